r"""Formatting conversations as training windows within a token budget, in built-in expressions.

A window reads ``<s>[SYS]...[/SYS][INST]...[/INST][ANS]...</s>``; any other role is ``[ROLE]name[TEXT]...[/ROLE]``.
A control string inside a text gets a backslash after its first character, as in ``<\/s>``, and one that already has
backslashes there gets one more. So no text can forge a turn, and the escaping can always be undone.

Prefix sums of the turns' tokens lay a conversation along a line, which is cut into cells. A window has the turns
that end in one cell, after the system turn in force and as many of the preceding turns as fit. Those are context:
only the new assistant turns are under the loss mask.

Sums and windows share one shuffle by conversation. A conversation with more turns than one task should take is summed
in ranges instead, and shuffled once more by window, which the budget bounds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.frames import extend, aggregate_by, union_all
from riskloom.llm.frames import let
from riskloom.operators.ordering import RunningAggregate, running_by_group_size

MIN_TURNS_PER_RANGE = 500
BEGIN = "<s>"
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
_CONTROL_TAIL = r"\\*(?:/?s>|/?(?:SYS|INST|ANS|ROLE|TEXT)\])"
_TURN_END = r"\[/(?:SYS|INST|ROLE)\]|</s>"
# Without a tokenizer, up to eight letters or digits count as a token, and so does any other visible character.
_TOKEN = r"[\p{L}\p{M}\p{N}]{1,8}|\S"


def format_conversations(
    turns: DataFrame,
    max_tokens: int = 1024,
    history_tokens: int = 256,
    tokens_col: str | None = None,
) -> DataFrame:
    """Cut conversations (``conv_id``, ``turn``, ``role``, ``text``) into windows of at most ``max_tokens``.

    A window has ``conv_id``, ``window_no`` (rising, with gaps), ``text``, ``n_tokens``, ``n_context_turns`` (the
    repeated turns at its start), ``n_new_turns``, and ``loss_spans``: the ``start`` (from 0) and ``length`` in code
    points of each new assistant text. Each turn is new in exactly one window. At most ``history_tokens`` of earlier
    turns are repeated. ``tokens_col`` names the texts' token counts; otherwise, and for nulls, they are estimated.

    No turn is ever cut: one that cannot fit beside the system turn is the only new turn of a window that is marked
    ``over_budget``. A null text or role is empty, and the null ``conv_id`` is one conversation. Null turn numbers
    come first, equal ones go by role and text, and repeated rows are repeated turns. An empty table gives no
    windows, and other columns are ignored.
    """
    return union_all(
        windows_by_conversation_size(turns, max_tokens, history_tokens, tokens_col)
    )


def windows_by_conversation_size(
    turns: DataFrame,
    max_tokens: int = 1024,
    history_tokens: int = 256,
    tokens_col: str | None = None,
) -> list[DataFrame]:
    """``format_conversations`` for callers that go on to group by conversation.

    The first frame is partitioned by ``conv_id``, which a union would lose. Very long conversations, if there are any,
    follow in a second one.
    """
    if not 0 <= 2 * history_tokens < max_tokens:
        raise ValueError(
            "history_tokens must be at least 0 and less than half of max_tokens"
        )
    budget = max_tokens - 1
    placed = (
        _assign_turns_to_windows(part, budget, history_tokens)
        for part in _count_turn_tokens(turns, tokens_col)
    )
    return [
        extend(
            _render_windows(_group_turns_by_window(part, budget)),
            over_budget=f"n_tokens > {max_tokens}",
        )
        for part in placed
    ]


def parse_windows(windows: DataFrame) -> DataFrame:
    """Add ``new_turns`` (role and text) and ``targets`` (the texts under the mask), parsed back from the text."""
    pieces = f"split(substr(text, {len(BEGIN) + 1}), r'{_TURN_END}')"
    known = " ".join(
        f"WHEN startswith(piece, '{opener}') THEN array('{role}', substr(piece, {len(opener) + 1}))"
        for role, (opener, _) in MARKERS.items()
    )
    parts = rf"CASE {known} ELSE split(substr(piece, length('[ROLE]') + 1), r'\[TEXT\]') END"
    turn = let(
        "part",
        parts,
        f"struct({_unescape('part[0]')} AS role, {_unescape('part[1]')} AS text)",
    )
    return extend(
        windows,
        new_turns=f"transform(filter({pieces}, (piece, i) -> i >= n_context_turns AND piece <> ''), piece -> {turn})",
        targets=f"transform(loss_spans, span -> {_unescape('substr(text, span.start + 1, span.length)')})",
    )


def _escape(text: str) -> str:
    return rf"regexp_replace({text}, r'[<\[](?={_CONTROL_TAIL})', r'$0\\')"


def _unescape(text: str) -> str:
    return rf"regexp_replace({text}, r'([<\[])\\(?={_CONTROL_TAIL})', '$1')"


def _count_turn_tokens(turns: DataFrame, tokens_col: str | None) -> list[DataFrame]:
    """Each turn's formatted ``piece``, its ``tokens`` with the markers, and the prefix sums around it.

    Very long conversations come in a frame of their own.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
        (F.col(tokens_col) if tokens_col else F.lit(None)).cast("long").alias("tokens"),
    )
    is_known = f"role IN ({', '.join(map(repr, MARKERS))})"
    counted = extend(
        rows,
        tokens=f"greatest(coalesce(tokens, regexp_count(text, r'{_TOKEN}')), 0) "
        f"+ if({is_known}, 2, 3 + regexp_count(role, r'{_TOKEN}'))",
    )
    known = " ".join(
        f"WHEN '{role}' THEN concat('{opener}', {_escape('text')}, '{closer}')"
        for role, (opener, closer) in MARKERS.items()
    )
    piece = f"CASE role {known} ELSE concat('[ROLE]', {_escape('role')}, '[TEXT]', {_escape('text')}, '[/ROLE]') END"
    parts = running_by_group_size(
        counted,
        ["conv_id"],
        ["turn", "role", "text"],
        MIN_TURNS_PER_RANGE,
        stop=RunningAggregate("tokens"),
        total=RunningAggregate("tokens", "group"),
        system=RunningAggregate(
            f"if(role = 'system', struct(turn, text, tokens, {piece} AS piece), NULL)",
            aggregate="max",
        ),
        reserved=RunningAggregate("if(role = 'system', tokens, 0)", "group", "max"),
    )
    return [extend(part, start="stop - tokens", piece=piece) for part in parts]


def _assign_turns_to_windows(
    turns: DataFrame, budget: int, history_tokens: int
) -> DataFrame:
    """Add the window in which each turn is new, and whether a later one might repeat it.

    The window of cell ``c`` can hold the tokens from ``c * stride`` on, and has the number ``2c``. A turn that ends
    in the cell but starts too early for it stands alone, under the odd number after its predecessor's cell.
    """

    def cell_at(position: str) -> str:
        return f"if(total <= {budget}, 0, greatest({position} - overlap - 1, 0) div stride)"

    room = f"greatest({budget} - reserved, 1)"
    overlapping = extend(turns, overlap=f"least({history_tokens}, {room} div 2)")
    cells = extend(
        extend(overlapping, stride=f"{room} - overlap"), cell=cell_at("stop")
    )
    return extend(
        cells,
        own_window=f"if(start >= cell * stride, 2 * cell, 2 * {cell_at('start')} + 1)",
        may_repeat=f"role <> 'system' AND tokens <= overlap AND cell < {cell_at('total')}",
    )


def _group_turns_by_window(placed: DataFrame, budget: int) -> DataFrame:
    """The ``turns`` of each window. A turn is offered as history to both windows that can follow its own."""
    offered = placed.selectExpr(
        "conv_id",
        "system",
        "overlap",
        "own_window",
        "struct(start, tokens, role, piece) AS turn",
        "explode(sequence(own_window, own_window + if(may_repeat, 2, 0))) AS window_no",
    )
    gathered = aggregate_by(
        extend(offered, new_start="if(window_no = own_window, turn.start, NULL)"),
        ["conv_id", "window_no", "overlap"],
        turns="sort_array(collect_list(turn))",
        n_new_turns="int(count(new_start))",
        first_new="min(new_start)",
        stop="max(turn.start + turn.tokens)",
        system="min_by(if(turn.role = 'system', NULL, struct(system.tokens, system.piece)), new_start)",
    )
    earliest = (
        f"greatest(first_new - overlap, stop + coalesce(system.tokens, 0) - {budget})"
    )
    system = "struct(-1L AS start, system.tokens AS tokens, 'system' AS role, system.piece AS piece)"
    retained = f"if(system.piece IS NULL, array(), array({system}))"
    return extend(
        gathered.filter("n_new_turns > 0"),
        turns=f"concat({retained}, filter(turns, turn -> turn.start >= least(first_new, {earliest})))",
    )


def _render_windows(windows: DataFrame) -> DataFrame:
    opener, closer = MARKERS["assistant"]
    before = f"aggregate(slice(widths, 1, i), {len(BEGIN + opener)}, (total, width) -> total + width)"
    span = f"struct({before} AS start, widths[i] - {len(opener + closer)} AS length)"
    spans = f"transform(turns, (turn, i) -> if(turn.role = 'assistant' AND turn.start >= first_new, {span}, NULL))"
    return windows.selectExpr(
        "conv_id",
        "window_no",
        f"concat('{BEGIN}', array_join(turns.piece, '')) AS text",
        f"array_compact({let('widths', 'transform(turns, turn -> length(turn.piece))', spans)}) AS loss_spans",
        "aggregate(turns, 1L, (total, turn) -> total + turn.tokens) AS n_tokens",
        "size(turns) - n_new_turns AS n_context_turns",
        "n_new_turns",
    )
