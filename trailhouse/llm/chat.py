"""Format conversations for training, with turn delimiters, escaped text and a loss mask."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailhouse.llm.template import (
    VARIABLES,
    Node,
    RenderBuffer,
    TemplateError,
    fold_constants,
    compile_renderer,
    names,
    parse,
)

TURNS_PER_PART = 1_000

# The ChatML format: its template source, control strings, and a regex that parses one turn.
CHATML = """
{%- for message in messages -%}
    {{ '<|im_start|>' + message.role + '\\n' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content }}{% endgeneration %}
    {%- else -%}
        {{ message.content }}
    {%- endif -%}
    {{ '<|im_end|>\\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}{{ '<|im_start|>' + 'assistant' + '\\n' }}{% endif -%}
"""
CHATML_CONTROLS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>")
CHATML_TURN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"

_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 10_000


class ChatTemplate:
    """A precompiled chat template in the language of :mod:`trailhouse.llm.template`.

    ``controls`` are control strings that only the template may emit. Any character in a message
    that could start one is escaped as a character reference such as ``&#60;``, as is an ``&`` that
    could start a reference, or a newline in a role. :func:`unescape` reverses the escaping.
    ``constants`` are additional template variables; ``add_generation_prompt`` defaults to false.
    """

    def __init__(
        self,
        source: str = CHATML,
        controls: Sequence[str] = CHATML_CONTROLS,
        **constants: object,
    ) -> None:
        if not all(
            control and control[0] not in "&#;0123456789" for control in controls
        ):
            raise TemplateError(
                "a control string can't be empty or begin like a reference"
            )
        bindings = {
            "true": True,
            "false": False,
            "add_generation_prompt": False,
        } | constants
        self.tree = fold_constants(parse(source), bindings)
        nodes = self.tree.children
        kinds = [node.kind for node in nodes]
        if "loop" not in kinds:
            raise TemplateError(
                "the template needs {% for message in messages %} at its top level"
            )
        loop_index = kinds.index("loop")
        head = Node("block", nodes[:loop_index])
        tail = Node("block", nodes[loop_index + 1 :])
        (turn,) = nodes[loop_index].children
        if undefined_names := names(head) | names(tail) | names(turn) - set(VARIABLES):
            raise TemplateError(
                f"not defined there: {', '.join(sorted(undefined_names))}"
            )
        prefix_regex = "|".join(
            _control_prefix_pattern(control) for control in (*controls, "&#")
        )
        patterns = {
            True: re.compile(prefix_regex),
            False: re.compile(rf"{prefix_regex}|\n"),
        }

        def escape(value: str, is_content: bool) -> str:
            return patterns[is_content].sub(lambda match: f"&#{ord(match[0])};", value)

        self._head, self._turn, self._tail = (
            compile_renderer(part, escape) for part in (head, turn, tail)
        )

    def render(
        self,
        messages: Sequence[tuple[str, str]],
        first_turn: int = 0,
        n_turns: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render a full or partial conversation's ``(role, content)`` pairs to text and loss spans."""
        n_turns = len(messages) if n_turns is None else n_turns
        buffer = RenderBuffer()
        if first_turn == 0:
            self._head({}, buffer)
        for index, (role, content) in enumerate(messages, first_turn):
            values = (
                role,
                content,
                index + 1,
                index,
                index == 0,
                index + 1 == n_turns,
                n_turns,
            )
            self._turn(dict(zip(VARIABLES, values)), buffer)
        if first_turn + len(messages) == n_turns:
            self._tail({}, buffer)
        return "".join(buffer.pieces), buffer.spans


def unescape(text: str) -> str:
    """Reverse the escaping that :class:`ChatTemplate` applies to a role or text."""
    return re.sub(r"&#([0-9]+);", lambda match: chr(int(match[1])), text)


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``first_turn``, ``text`` and ``loss_spans``, whose ``start`` and ``end``
    are code point offsets. Each conversation yields one row, unless its turn numbers span several
    ranges of ``turns_per_part`` or are partly null. In that case its parts are rendered by
    separate tasks, and concatenating their texts in ``first_turn`` order gives the full text.

    Rows are ordered by turn, nulls last, with ties broken by role and text; duplicates are kept. A
    null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    """
    span = F.coalesce(
        F.floor(F.col("turn") / turns_per_part), F.lit(2**63 - 1)
    ).alias("span")
    keyed_df = turns_df.select(
        F.struct("conv_id", span).alias("key"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    conv_window = Window.partitionBy("key.conv_id")
    counts_df = keyed_df.groupBy("key").count()
    offsets_df = counts_df.select(
        "key",
        (F.sum("count").over(conv_window.orderBy("key.span")) - F.col("count")).alias(
            "before"
        ),
        F.sum("count").over(conv_window).alias("n_turns"),
    )
    rank = (
        F.row_number().over(Window.partitionBy("key").orderBy("turn", "role", "text"))
        - 1
    )
    first_turn = F.col("before") + F.col("rank") - F.col("rank") % turns_per_part
    parts_df = (
        keyed_df.withColumn("rank", rank)
        .join(offsets_df, "key")
        .groupBy("key", first_turn.alias("first_turn"), "n_turns")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "role", "text"))).alias(
                "messages"
            )
        )
    )

    def render(messages: pa.Array, first_turn: pa.Array, n_turns: pa.Array) -> pa.Array:
        pairs = ([(m["role"], m["text"]) for m in part.as_py()] for part in messages)
        rendered_parts = map(
            template.render, pairs, first_turn.to_pylist(), n_turns.to_pylist()
        )
        return pa.array(
            rendered_parts, pa.struct({"text": pa.string(), "loss_spans": _SPANS})
        )

    render_udf = F.arrow_udf(
        render, "text string, loss_spans array<struct<start: long, end: long>>"
    )
    rendered_df = parts_df.withColumn(
        "page", render_udf("messages", "first_turn", "n_turns")
    )
    return rendered_df.select("key.conv_id", "first_turn", "page.*")


def digest_formatted(
    formatted_df: DataFrame, turn_pattern: str = CHATML_TURN
) -> DataFrame:
    """Parse and hash formatted conversations to verify that no turn was lost, altered or injected.

    ``turn_pattern`` captures a turn's role and text. For each ``conv_id`` the result has
    ``n_turns``, ``turns_sha256`` over the newline-terminated roles and texts, ``loss_chars`` and
    ``loss_sha256`` over the unescaped text in the loss spans, and ``formatted_chars``. Parts are
    hashed incrementally, so a conversation is never assembled in memory.
    """
    key_type = formatted_df.schema["conv_id"].dataType.simpleString()

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            parts = chain.from_iterable(
                batch.to_pylist() for batch in chain([first_batch], batches)
            )
            grouped = groupby(parts, itemgetter("conv_id"))
            results = (
                (conv_id, _digest_conversation(group, turn_pattern))
                for conv_id, group in grouped
            )
            while chunk := list(islice(results, _ROWS_PER_BATCH)):
                conv_ids = pa.array(
                    [conv_id for conv_id, _ in chunk], first_batch["conv_id"].type
                )
                digest_batch = pa.RecordBatch.from_pylist(
                    [digest for _, digest in chunk]
                )
                yield digest_batch.add_column(0, "conv_id", conv_ids)

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_df.mapInArrow(
        digest_partition, f"conv_id {key_type}, {_DIGEST_SCHEMA}"
    )


def _control_prefix_pattern(control: str) -> str:
    """Build a regex for ``control``'s first character when followed by its second or end of text."""
    return rf"{re.escape(control[0])}(?={re.escape(control[1:2])}|\Z)"


def _digest_conversation(parts: Iterable[dict], turn_pattern: str) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in re.findall(turn_pattern, part["text"]):
            n_turns += 1
            turns_hash.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
