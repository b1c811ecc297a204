"""DuckDB SQL equivalent of the file ingestion stream's final result."""

from riskloom.plans.shared_sql import PARSED_FILES_CTES, SCORABLE_CARD, number
from riskloom.profiles import CARD

_CELLS = ", ".join(
    f"""{number(f"fields[list_position(header, '{source}')]")} AS {name}"""
    for source, name in zip(CARD.source_columns, CARD.columns)
)

INGEST_CARD_FILES_STREAM = f"""
WITH {PARSED_FILES_CTES}
SELECT * REPLACE (y_true::INT AS y_true) FROM (SELECT file_name, line_no, {_CELLS} FROM data_lines)
WHERE {SCORABLE_CARD} AND y_true IN (0, 1)
"""
