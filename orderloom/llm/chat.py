"""Format conversations of typed content parts as training text, with a loss mask and a list of attachments.

A turn is ``<|im_start|>role<|im_sep|>content<|im_end|>`` followed by a newline. Its content lists its parts in order,
one per line: text inline, and images, audio and documents as placeholders. In roles and texts, ``<|`` is escaped as
``<\\|`` (and ``<\\|`` as ``<\\\\|``), which prevents marker injection and is fully reversible.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.columns import let, null_to_empty, prefix_sums, total, split_words
from orderloom.llm.tables import materialize_to_disk

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_SEGMENT = 256
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

_MARKERS_PER_TURN = 3


@dataclass(frozen=True)
class PartVisitor:
    """Flattens one content part into its ``text`` in the transcript and the ``n_tokens`` that it expands to.

    An attachment whose size is missing or not positive counts as one patch, second or page. Text token counts are
    approximated by word counts. Override a method to match another model's encoder.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's ``type``. A null part, or one with a null or unknown type, is treated as text."""
        return (
            F.when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Escape the text and count one token per word."""
        text = null_to_empty(part["text"])
        return make_flattened_part(escape(text), F.size(split_words(text)))

    def visit_image(self, part: Column) -> Column:
        """Emit an image placeholder and count one token per square patch."""
        patches_x, patches_y = (
            F.ceil(_positive_size_or_one(part[dim]) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return make_flattened_part(F.lit("<|image|>"), patches_x * patches_y, part)

    def visit_audio(self, part: Column) -> Column:
        """Emit an audio placeholder and count a fixed number of tokens per second."""
        return make_flattened_part(
            F.lit("<|audio|>"),
            F.ceil(_positive_size_or_one(part["seconds"]) * self.tokens_per_second),
            part,
        )

    def visit_document(self, part: Column) -> Column:
        """Emit a document placeholder and count a fixed number of tokens per page."""
        return make_flattened_part(
            F.lit("<|document|>"),
            _positive_size_or_one(part["pages"]) * self.tokens_per_page,
            part,
        )


def make_flattened_part(
    text: Column, n_tokens: Column, attachment: Column | None = None
) -> Column:
    """Build the struct that visitor methods return, with the ``type`` and ``uri`` of ``attachment`` if given."""
    part_type, uri = (
        F.lit(None).cast("string") if attachment is None else attachment[name]
        for name in ("type", "uri")
    )
    return F.struct(
        text.alias("text"),
        n_tokens.cast("long").alias("n_tokens"),
        part_type.alias("type"),
        uri.alias("uri"),
    )


def make_content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part of the given type. Omitted ``PART_FIELDS`` default to null."""
    fields = {**fields, "type": F.lit(part_type)}
    return F.struct(
        *[
            fields.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        ]
    )


def with_text_parts(messages: DataFrame) -> DataFrame:
    """Wrap each message's ``text`` in a single-element ``parts`` array for :func:`format_conversations`."""
    return messages.withColumn(
        "parts", F.array(make_content_part("text", text=F.col("text")))
    )


def escape(text: Column) -> Column:
    """Escape every sequence that could start a marker."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format messages with columns ``conv_id``, ``turn``, ``role`` and ``parts`` as training text.

    Each output row is one ``segment`` of a ``conv_id``: a range of ``turns_per_segment`` turn numbers. Most
    conversations fit in one row, while very long ones are split across tasks. The other columns are listed below,
    with offsets in code points relative to the segment:

    - ``text``, ``n_turns``, and ``n_tokens`` with all attachments expanded.
    - ``loss_spans``: the ``start`` and ``end`` of the content of each turn of a trained role.
    - ``attachments``: the ``type``, ``uri``, ``n_tokens`` and ``start`` of each placeholder, in order.

    Null turn numbers sort last. Ties are broken by role and content, and duplicates are kept. Null roles, texts and
    parts are treated as empty; messages with a null ``conv_id`` form one conversation. Texts are never truncated.
    Empty input produces empty output. Other input columns are ignored.
    """
    parts = F.coalesce(
        F.transform("parts", lambda part: visitor.visit(part)), F.array()
    )
    message = F.struct(
        _turn_number().alias("turn"),
        null_to_empty("role").alias("role"),
        parts.alias("parts"),
    )
    segments = (
        messages.select(
            "conv_id",
            _segment_index(turns_per_segment).alias("segment"),
            message.alias("message"),
        )
        .repartition("conv_id", "segment")
        .groupBy("conv_id", "segment")
        .agg(F.sort_array(F.collect_list("message")).alias("messages"))
    )
    turns = F.transform("messages", lambda msg: _render_turn(msg, trained_roles))
    return segments.select(
        "conv_id", "segment", let(turns, _concat_turns).alias("all")
    ).select("conv_id", "segment", "all.*")


def parse_turns(text: Column) -> Column:
    """Parse formatted text into the unescaped ``role`` and ``content`` of each turn."""

    def parse_turn(fields: Column) -> Column:
        role = F.substr(fields[0], F.lit(len(TURN_START) + 1))
        return F.struct(
            unescape(role).alias("role"), unescape(fields[1]).alias("content")
        )

    turns = F.filter(F.split(text, rf"\Q{TURN_END}\E"), lambda turn: turn != "")
    return F.transform(
        F.transform(turns, lambda turn: F.split(turn, rf"\Q{ROLE_END}\E")), parse_turn
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Extract the text covered by ``loss_spans``, unescaped and concatenated without a separator."""
    span_texts = F.transform(
        loss_spans,
        lambda span: F.substr(text, span["start"] + 1, span["end"] - span["start"]),
    )
    return F.array_join(F.transform(span_texts, unescape), "")


def compute_conversation_digests(segments: DataFrame) -> DataFrame:
    """Parse formatted segments and compute counts and checksums to audit each conversation against its source.

    ``turns_sha256`` covers each turn's role and content, each followed by a newline, and ``loss_sha256`` covers the
    text in the loss spans. Segments are parsed in parallel, but partial SHA-256 digests cannot be merged, so all
    parsed fragments of a conversation must fit in a single value.
    """
    by_conversation = (
        _parse_segments(segments).repartition("conv_id").groupBy("conv_id")
    )
    return _digest_fragments(
        by_conversation.agg(F.sort_array(F.collect_list("fragment")).alias("fragments"))
    )


def audit_formatting(
    messages: DataFrame, turns_per_segment: int = TURNS_PER_SEGMENT
) -> DataFrame:
    """Format messages and return their digests, as in :func:`compute_conversation_digests`.

    Only multi-segment conversations are shuffled twice.
    """
    segment = _segment_index(turns_per_segment)
    conversations = messages.groupBy("conv_id").agg(
        (F.min(segment) < F.max(segment)).alias("is_long")
    )
    multi_segment_ids = materialize_to_disk(
        conversations.filter("is_long").select(F.col("conv_id").alias("long_id"))
    )

    def format_subset(join_type: str) -> DataFrame:
        projected = messages.select("conv_id", "turn", "role", "parts")
        subset = projected.join(
            multi_segment_ids, F.col("conv_id").eqNullSafe(F.col("long_id")), join_type
        )
        return format_conversations(subset, turns_per_segment=turns_per_segment)

    single_segment_digests = _digest_fragments(
        _parse_segments(format_subset("left_anti")).withColumn(
            "fragments", F.array("fragment")
        )
    )
    return single_segment_digests.union(
        compute_conversation_digests(format_subset("left_semi"))
    )


def _parse_segments(segments: DataFrame) -> DataFrame:
    def build_fragment(turns: Column) -> Column:
        lines = F.transform(
            turns,
            lambda turn: F.concat_ws("\n", turn["role"], turn["content"], F.lit("")),
        )
        return F.struct(
            "segment",
            F.size(turns).alias("n_turns"),
            F.length("text").alias("chars"),
            F.array_join(lines, "").alias("turns"),
            extract_loss_text(F.col("text"), F.col("loss_spans")).alias("loss"),
        )

    return segments.select(
        "conv_id", let(parse_turns(F.col("text")), build_fragment).alias("fragment")
    )


def _digest_fragments(conversations: DataFrame) -> DataFrame:
    loss_text = F.array_join("fragments.loss", "")
    return conversations.select(
        "conv_id",
        total(F.col("fragments.n_turns")).alias("n_turns"),
        F.sha2(F.array_join("fragments.turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        total(F.col("fragments.chars")).alias("formatted_chars"),
    )


def _turn_number() -> Column:
    return F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))


def _segment_index(turns_per_segment: int) -> Column:
    return F.call_function("div", _turn_number(), F.lit(turns_per_segment))


def _positive_size_or_one(size: Column) -> Column:
    return F.when((size > 0) & (size < 2**31), size.cast("double")).otherwise(1.0)


def _attachment_struct(part: Column, start: Column) -> Column:
    return F.struct(
        *[part[name].alias(name) for name in ("type", "uri", "n_tokens")],
        start.alias("start"),
    )


def _render_turn(message: Column, trained_roles: Sequence[str]) -> Column:
    """Render a message as a turn's text and metadata. Offsets are relative to the start of the turn."""
    parts = message["parts"]

    def build_turn(header: Column) -> Column:
        line_ends = prefix_sums(
            F.transform(parts, lambda part: F.length(part["text"]) + 1)
        )
        parts_with_offsets = F.zip_with(
            parts,
            line_ends,
            lambda part, end: _attachment_struct(
                part, F.length(header) + end - F.length(part["text"]) - 1
            ),
        )
        return F.struct(
            F.concat(header, F.array_join(parts["text"], "\n"), F.lit(TURN_END)).alias(
                "text"
            ),
            F.length(header).alias("content_start"),
            message["role"].isin(*trained_roles).alias("is_trained"),
            (
                total(parts["n_tokens"])
                + F.size(split_words(message["role"]))
                + _MARKERS_PER_TURN
            ).alias("n_tokens"),
            F.filter(parts_with_offsets, lambda part: part["type"].isNotNull()).alias(
                "attachments"
            ),
        )

    return let(
        F.concat(F.lit(TURN_START), escape(message["role"]), F.lit(ROLE_END)),
        build_turn,
    )


def _concat_turns(turns: Column) -> Column:
    """Concatenate rendered turns and make their offsets relative to the segment."""

    def shift_offsets(turn: Column, end: Column) -> Column:
        start = end - F.length(turn["text"])
        span = F.struct(
            (start + turn["content_start"]).alias("start"),
            (end - len(TURN_END)).alias("end"),
        )
        attachments = F.transform(
            turn["attachments"],
            lambda part: _attachment_struct(part, start + part["start"]),
        )
        return F.struct(
            F.when(turn["is_trained"], span).alias("loss_span"),
            attachments.alias("attachments"),
        )

    def build_segment(shifted_turns: Column) -> Column:
        return F.struct(
            F.array_join(turns["text"], "").alias("text"),
            F.size(turns).cast("long").alias("n_turns"),
            total(turns["n_tokens"]).alias("n_tokens"),
            F.filter(shifted_turns["loss_span"], lambda span: span.isNotNull()).alias(
                "loss_spans"
            ),
            F.flatten(shifted_turns["attachments"]).alias("attachments"),
        )

    end_offsets = prefix_sums(F.transform(turns, lambda turn: F.length(turn["text"])))
    return let(F.zip_with(turns, end_offsets, shift_offsets), build_segment)
