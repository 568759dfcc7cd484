"""Convert chat records of various layouts to training text with a loss mask, in pure Spark SQL.

Each record is a JSON document. Its nested field paths are hashed into a schema fingerprint, which
selects a declared layout. The layout maps the record's fields to (role, text) turns.
"""

import itertools
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import md5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratemart.llm.frames import evaluate_once, prefix_sums

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"


def _get_string(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "string")


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )


def _map_lookup(key: Column, table: Mapping[str, str]) -> Column:
    return F.try_element_at(
        F.create_map(*map(F.lit, itertools.chain(*table.items()))), key
    )


@dataclass(frozen=True)
class FieldsSource:
    """Builds one `role` turn by joining the non-null fields at `paths` with blank lines."""

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        """Return a one-turn array, or an empty array if the record has none of the fields."""
        texts = F.array_compact(
            F.array(*(_get_string(record, path) for path in self.paths))
        )
        turn = _make_turn(
            F.lit(self.role), F.array_join(F.array_remove(texts, ""), "\n\n")
        )
        return F.when(F.size(texts) > 0, F.array(turn)).otherwise(F.array())


@dataclass(frozen=True)
class MessagesSource:
    """Builds one turn per element of the array at `path`, mapping role names through `roles`."""

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        """The field paths this source reads."""
        return f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"

    def turns(self, record: Column) -> Column:
        """Return the record's turns in message order."""

        def message_to_turn(message: Column) -> Column:
            role = _get_string(message, self.role)
            mapped_role = (
                F.coalesce(_map_lookup(role, self.roles), role) if self.roles else role
            )
            return _make_turn(mapped_role, _get_string(message, self.text))

        messages = F.try_variant_get(record, f"$.{self.path}", "array<variant>")
        return F.coalesce(F.transform(messages, message_to_turn), F.array())


@dataclass(frozen=True)
class Layout:
    """A named record format, defined by an ordered sequence of turn sources."""

    name: str
    sources: tuple[FieldsSource | MessagesSource, ...]

    @property
    def paths(self) -> list[str]:
        """The sorted field paths this layout reads."""
        return sorted({path for source in self.sources for path in source.paths})

    @property
    def fingerprints(self) -> list[str]:
        """The schema fingerprints of all non-empty subsets of this layout's fields."""
        sizes = range(1, len(self.paths) + 1)
        subsets = (
            subset
            for size in sizes
            for subset in itertools.combinations(self.paths, size)
        )
        return [md5("\n".join(paths).encode()).hexdigest() for paths in subsets]


_SYSTEM_SOURCE = FieldsSource("system", ("system",))
_SPEAKER_ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def _prompt_response_layout(
    name: str, prompt_paths: tuple[str, ...], response_paths: tuple[str, ...]
) -> Layout:
    return Layout(
        name,
        (
            _SYSTEM_SOURCE,
            FieldsSource("user", prompt_paths),
            FieldsSource("assistant", response_paths),
        ),
    )


# Common layouts of public instruction and chat datasets.
LAYOUTS = (
    Layout("messages", (_SYSTEM_SOURCE, MessagesSource("messages", "role", "content"))),
    Layout(
        "speakers",
        (
            _SYSTEM_SOURCE,
            MessagesSource("conversations", "from", "value", _SPEAKER_ROLES),
        ),
    ),
    Layout(
        "dialogue",
        (_SYSTEM_SOURCE, MessagesSource("dialogue.turns", "author.role", "text")),
    ),
    _prompt_response_layout(
        "instruction", ("instruction", "input", "context"), ("output", "response")
    ),
    _prompt_response_layout("prompt", ("prompt",), ("completion", "response")),
    _prompt_response_layout(
        "question", ("context", "question"), ("answer", "response")
    ),
)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `turn_start`, role, `role_end`, text, `turn_end`. Defaults to ChatML.

    Markers and `reserved` strings inside a text are escaped by replacing their first character
    with a numeric entity, so `</s>` becomes `&#60;/s>`. All other text is unchanged.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    reserved: tuple[str, ...] = (
        "<|im_end|>",
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
    )

    def __post_init__(self):
        for control in (self.turn_start, self.role_end, self.turn_end, *self.reserved):
            if not re.fullmatch(r"[^&#;0-9][^&]*", control):
                raise ValueError(f"{control!r} could be confused with an escape")
        for marker in (self.role_end, self.turn_end):
            if any(marker.endswith(marker[:size]) for size in range(1, len(marker))):
                raise ValueError(
                    f"{marker!r} overlaps itself, so a text could run into it"
                )

    def escape(self, text: Column, *extra_controls: str) -> Column:
        """Escape the template's control strings and any `extra_controls` in the text."""
        text = F.replace(text, F.lit("&#"), F.lit("&#38;#"))
        controls = sorted(
            {self.turn_start, self.turn_end, *self.reserved, *extra_controls}
        )
        for first_char, group in itertools.groupby(
            controls, key=lambda control: control[0]
        ):
            suffixes = "|".join(re.escape(control[1:]) for control in group)
            text = F.regexp_replace(
                text, f"{re.escape(first_char)}(?={suffixes})", f"&#{ord(first_char)};"
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`, restoring the original text."""
        controls = (self.turn_start, self.role_end, self.turn_end, *self.reserved)
        for first_char in (*sorted({control[0] for control in controls}), "&"):
            text = F.replace(text, F.lit(f"&#{ord(first_char)};"), F.lit(first_char))
        return text

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into its turns."""

        def parse_turn(block: Column) -> Column:
            body = F.substr(block, F.lit(len(self.turn_start) + 1))
            role = F.substring_index(body, self.role_end, 1)
            text = F.substr(body, F.length(role) + len(self.role_end) + 1)
            return _make_turn(self.unescape(role), self.unescape(text))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def read_masked(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of each loss span."""

        def extract_span(encoded: Column, span: Column) -> Column:
            span_bytes = F.substring(
                encoded, span["start"] + 1, span["end"] - span["start"]
            )
            return self.unescape(span_bytes.cast("string"))

        return evaluate_once(
            formatted.cast("binary"),
            lambda encoded: F.transform(
                loss_spans, lambda span: extract_span(encoded, span)
            ),
        )


CHATML = ChatTemplate()


def field_paths(value: Column, depth: int, path: Column | None = None) -> Column:
    """The paths to a variant's leaves, such as `messages[].role`, followed for `depth` steps."""
    current_path = F.lit("") if path is None else path
    if depth == 0:
        return F.array(current_path)

    def get_entry_paths(entry: Column) -> Column:
        child_path = (
            entry["key"] if path is None else F.concat(path, F.lit("."), entry["key"])
        )
        return field_paths(entry["value"], depth - 1, child_path)

    def get_element_paths(element: Column) -> Column:
        return field_paths(element, depth - 1, F.concat(current_path, F.lit("[]")))

    fields = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
    non_null_fields = F.filter(fields, lambda entry: ~F.is_variant_null(entry["value"]))
    elements = F.try_variant_get(value, "$", "array<variant>")
    nested = F.coalesce(
        F.transform(non_null_fields, get_entry_paths),
        F.transform(elements, get_element_paths),
    )
    return F.coalesce(F.array_distinct(F.flatten(nested)), F.array(current_path))


def normalize_turns(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    id_col: str = "conv_id",
    json_col: str = "record",
    order_col: str | None = None,
) -> DataFrame:
    """Parse each record into `conv_id`, `position`, `paths`, `fingerprint`, `layout` and `turns`.

    The fingerprint covers only non-null paths read by at least one layout, so metadata fields
    don't affect it. The first matching layout is used. Records that are null, are invalid JSON,
    match no layout or mix two layouts get a null `layout` and no turns; use their `paths` to
    declare a new layout.
    """
    known_paths = sorted({path for layout in layouts for path in layout.paths})
    depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)
    layout_by_fingerprint = {
        f: layout.name for layout in reversed(layouts) for f in layout.fingerprints
    }

    record = F.col("record")
    matched_paths = F.array_intersect("paths", F.lit(known_paths))
    turn_exprs = [
        F.when(
            F.col("layout") == layout.name,
            F.concat(
                *(source.turns(record).cast(_TURNS_SCHEMA) for source in layout.sources)
            ),
        )
        for layout in layouts
    ]
    return (
        records.select(
            F.col(id_col).alias("conv_id"),
            (F.col(order_col) if order_col else F.lit(0)).alias("position"),
            F.try_parse_json(F.col(json_col).cast("string")).alias("record"),
        )
        .withColumn(
            "paths", F.sort_array(F.array_remove(field_paths(record, depth), ""))
        )
        .withColumn("fingerprint", F.md5(F.array_join(matched_paths, "\n")))
        .withColumn("layout", _map_lookup(F.col("fingerprint"), layout_by_fingerprint))
        .withColumn("turns", F.coalesce(*turn_exprs, F.array().cast(_TURNS_SCHEMA)))
        .drop("record")
    )


def format_chats(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    template: ChatTemplate = CHATML,
    trained_role: str = "assistant",
    id_col: str = "conv_id",
    json_col: str = "record",
    order_col: str | None = None,
) -> DataFrame:
    """Format conversations as `conv_id`, `text`, `loss_spans` and an `n_unmapped` record count.

    Without `order_col`, each record is one conversation, there is no shuffle, and ids may be null
    or duplicated. With it, records sharing an id are merged into one conversation, which must fit
    in a single value. They are sorted by `order_col`, nulls last, with ties broken by role and
    text. Duplicate records are retained, and a record with a null id is its own conversation.
    Other columns are ignored.

    `loss_spans` cover the texts of `trained_role` as zero-based, end-exclusive UTF-8 byte offsets,
    to match byte-level tokenizers. A message's null role or text becomes an empty string. A
    conversation with no turns yields empty text, and an empty input yields no rows.
    """
    normalized = normalize_turns(records, layouts, id_col, json_col, order_col)
    normalized = normalized.withColumn(
        "n_unmapped", F.col("layout").isNull().cast("long")
    )
    chats = normalized.select("conv_id", "turns", "n_unmapped")
    if order_col:
        sorted_parts = F.sort_array(
            F.collect_list(F.struct(F.isnull("position"), "position", "turns"))
        )
        grouped = normalized.where("conv_id IS NOT NULL").groupBy("conv_id")
        grouped = grouped.agg(F.flatten(sorted_parts["turns"]), F.sum("n_unmapped"))
        chats = chats.where("conv_id IS NULL").union(grouped)

    def render_turn(turn: Column) -> Column:
        role = template.escape(turn["role"], template.role_end)
        header = F.concat(F.lit(template.turn_start), role, F.lit(template.role_end))
        rendered = F.concat(
            header, template.escape(turn["text"]), F.lit(template.turn_end)
        )
        loss_offset = F.when(turn["role"] == trained_role, F.octet_length(header))
        return F.struct(rendered.alias("text"), loss_offset.alias("loss_from"))

    def get_loss_span(block: Column, block_end: Column) -> Column:
        start = block_end - F.octet_length(block["text"]) + block["loss_from"]
        end = block_end - len(template.turn_end.encode())
        return F.when(
            start.isNotNull(), F.struct(start.alias("start"), end.alias("end"))
        )

    block_ends = prefix_sums(
        F.transform("blocks", lambda block: F.octet_length(block["text"]))
    )
    return chats.withColumn("blocks", F.transform("turns", render_turn)).select(
        "conv_id",
        F.array_join("blocks.text", "").alias("text"),
        F.array_compact(F.zip_with("blocks", block_ends, get_loss_span)).alias(
            "loss_spans"
        ),
        "n_unmapped",
    )
