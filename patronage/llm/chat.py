"""Format multimodal conversations as training text, with a loss mask and a list of attachments.

Each turn is rendered as ``<turn><role>user</role>...</turn>`` followed by a newline. A visitor flattens its parts in
order: text is escaped, and images, audio and documents become ``<image/>``, ``<audio/>`` or ``<document/>``
placeholders, each recorded with its URI and the number of tokens the model will expand it to. Only built-in Spark
expressions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
TURNS_PER_SEGMENT = 1024
_TURN_END_TAG = "</turn>\n"
_TURN_PATTERN = r"(?s)<turn><role>(.*?)</role>(.*?)</turn>\n"


def escape_markup(text: Column) -> Column:
    """Escape each ``<`` that could start a template tag and each ``&`` that could start an entity.

    This includes partial matches at the end of the text, which the next part might complete. Other markup, such as in
    code snippets, is left unchanged.
    """
    amp_escaped = F.regexp_replace(
        F.coalesce(text, F.lit("")), r"&(?=amp;|lt;|[a-z]{0,3}\z)", "&amp;"
    )
    return F.regexp_replace(
        amp_escaped, r"<(?=/?(?:turn|role|image|audio|document)|[/a-z]{0,8}\z)", "&lt;"
    )


def unescape(text: Column) -> Column:
    return F.replace(
        F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&")
    )


def text_to_parts(text: Column) -> Column:
    """Wrap plain text in a single-element array of parts."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_SCHEMA))


@dataclass(frozen=True)
class PartVisitor:
    """Renders each type of content part. Subclass it, or change the token rates, to match a model's encoders.

    A missing or negative size counts as one tile, second or page. Parts of unknown type are treated as text.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512

    def visit(self, part: Column) -> Column:
        """Return the part's rendered text (``piece``) and, for attachments, ``type``, ``uri`` and ``n_tokens``."""
        return (
            F.when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    def text(self, part: Column) -> Column:
        return _rendered_part_struct(
            escape_markup(part["text"]), F.lit(None), F.lit(None), F.lit(None)
        )

    def image(self, part: Column) -> Column:
        n_tiles = _ceil_at_least_one(
            part["width"] / self.tile_pixels
        ) * _ceil_at_least_one(part["height"] / self.tile_pixels)
        return _render_attachment("image", part, n_tiles * self.tokens_per_tile)

    def audio(self, part: Column) -> Column:
        return _render_attachment(
            "audio", part, _ceil_at_least_one(part["seconds"]) * self.tokens_per_second
        )

    def document(self, part: Column) -> Column:
        return _render_attachment(
            "document", part, _ceil_at_least_one(part["pages"]) * self.tokens_per_page
        )


def _ceil_at_least_one(value: Column) -> Column:
    return F.greatest(F.ceil(value).try_cast("int"), F.lit(1)).cast("bigint")


def _render_attachment(part_type: str, part: Column, n_tokens: Column) -> Column:
    return _rendered_part_struct(
        F.lit(f"<{part_type}/>"), F.lit(part_type), part["uri"], n_tokens
    )


def _rendered_part_struct(*fields: Column) -> Column:
    return F.struct(*fields).cast(
        "struct<piece: string, type: string, uri: string, n_tokens: bigint>"
    )


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART_SCHEMA``) as training text.

    Returns one row per ``conv_id`` and ``segment``. A segment is a range of ``turns_per_segment`` turn numbers, so no
    task has to collect an unbounded conversation; most conversations fit in one. Each row has ``n_turns``, the
    ``formatted`` text, ``loss_spans`` covering the content of each assistant turn, ``attachments`` in placeholder order
    (``turn``, ``type``, ``uri``, ``n_tokens``) and their total ``attachment_tokens``.

    Rows are ordered by turn, nulls last, with ties broken by role and content. Duplicate rows are kept. A null role,
    text or parts array is treated as empty. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input gives an empty result.
    """
    rendered_parts = F.transform(
        F.coalesce("parts", F.array().cast(f"array<{PART_SCHEMA}>")), visitor.visit
    )
    turn = F.col("turn").cast("bigint")
    flattened_df = turns_df.select(
        "conv_id",
        turn.alias("turn"),
        F.floor(turn / turns_per_segment).alias("segment"),
        F.coalesce("role", F.lit("")).alias("role"),
        rendered_parts.alias("visited"),
    ).withColumns(
        {
            "head": F.concat(
                F.lit("<turn><role>"), escape_markup(F.col("role")), F.lit("</role>")
            ),
            "content": F.array_join("visited.piece", ""),
            "attachments": F.transform(
                F.filter("visited", lambda part: part["type"].isNotNull()),
                lambda part: F.struct(
                    "turn",
                    *(part[name].alias(name) for name in ("type", "uri", "n_tokens")),
                ),
            ),
        }
    )
    sort_keys = (
        F.col("turn").asc_nulls_last(),
        "role",
        unescape(F.col("content")),
        "attachments",
    )
    running_window = (
        Window.partitionBy("conv_id", "segment")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turn_text = F.concat("head", "content", F.lit(_TURN_END_TAG))
    offsets_df = flattened_df.withColumn(
        "end",
        (F.sum(F.length(turn_text)).over(running_window) - len(_TURN_END_TAG)).cast(
            "int"
        ),
    )
    loss_span = F.when(
        F.col("role") == "assistant",
        F.struct((F.col("end") - F.length("content")).alias("start"), "end"),
    )
    turn_struct = F.struct(
        "end", turn_text.alias("written"), loss_span.alias("loss"), "attachments"
    )
    attachments = F.flatten("turns.attachments")
    n_tokens = F.aggregate(
        attachments["n_tokens"], F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return (
        offsets_df.groupBy("conv_id", "segment")
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
        .select(
            "conv_id",
            "segment",
            F.size("turns").alias("n_turns"),
            F.array_join("turns.written", "").alias("formatted"),
            F.array_compact("turns.loss").alias("loss_spans"),
            attachments.alias("attachments"),
            n_tokens.alias("attachment_tokens"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into the ``role`` and ``text`` of each turn. Placeholders remain in the text."""
    roles, texts = (
        F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        texts,
        lambda role, text: F.struct(
            unescape(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without separators."""
    span_texts = F.transform(
        loss_spans,
        lambda span: formatted.substr(span["start"] + 1, span["end"] - span["start"]),
    )
    return F.array_join(F.transform(span_texts, unescape), "")


def compute_conversation_digests(segments_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of the parsed text, for auditing an export.

    Segments are parsed and counted before the shuffle. Partial digests cannot be merged, so the two strings to be
    hashed, and no other text, are then collected per conversation.
    """
    turns = parse_turns(F.col("formatted"))
    lines = F.transform(
        turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = extract_loss_text(F.col("formatted"), F.col("loss_spans"))
    parsed_df = segments_df.select(
        "conv_id", "segment", "formatted", lines.alias("lines"), loss_text.alias("loss")
    )
    segment_struct = F.struct(
        F.isnull("segment"), "segment", F.array_join("lines", "").alias("lines"), "loss"
    )
    conversations_df = parsed_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(segment_struct)).alias("pieces"),
        F.sum(F.size("lines")).alias("n_turns"),
        F.sum(F.length("loss")).alias("loss_chars"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    return conversations_df.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("pieces.lines", ""), 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2(F.array_join("pieces.loss", ""), 256).alias("loss_sha256"),
        "formatted_chars",
    )
