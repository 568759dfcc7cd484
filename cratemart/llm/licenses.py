"""Detect license statements using conditional compression.

A fast prefilter selects texts containing a license keyword (cue), and the words around the cues
form blocks. Each block is compressed with each template as a raw zstandard dictionary; the bytes
saved measure how much of the template appears in the block. The best-scoring templates are then
aligned with the block word by word, because a digit or a "not" barely affects the compressed size
but does change the license.
"""

import bisect
import difflib
import functools
import itertools
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cratemart.llm.frames import sanitize_text
from cratemart.llm.license_texts import LicenseTemplate, standard_templates

# Every template must contain at least one of these keywords or prefixes.
CUES = ("licen", "permi", "rights", "commons", "domain", "gpl", "cc by", "cc-by", "cc0")

# Stop words may vary between statements of the same license; meaning-changing words must match.
_STOP_WORDS = frozenset({"a", "the", "terms", "of", "version", "v"})
_NEGATIONS = frozenset({"no", "not", "non", "never", "neither", "nor"})
_MEANING_CHANGING_WORDS = _NEGATIONS | {
    "only",
    "later",
    "lesser",
    "affero",
    "without",
    "except",
    "prohibited",
}

_WORD_PATTERN = r"\p{L}+?(?=[vV][0-9])|\p{L}+|[0-9]+(?:\.[0-9]+)*"
# A template is a candidate if it saves this fraction of the bytes it saves on its own text,
# within a tolerance of a few bytes.
_MIN_SAVINGS_RATIO = 0.5
_NOISE_BYTES = 6
# Templates of up to this many words are treated as license names and must match exactly.
_NAME_WORDS = 12
_MAX_INSERTION_LENGTH = 12
_NEGATION_WINDOW = 3
_BLOCK_CACHE_SIZE = 1024

_MATCHES_SCHEMA = """array<struct<
    license: string, start: long, end: long, saved_bytes: long, coverage: double,
    confirmed: boolean, differences: array<struct<expected: string, found: string>>>>"""


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    cues: Sequence[str] = CUES,
    min_coverage: float = 0.9,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per input row with `doc_id` and non-overlapping `matches`, sorted by start.

    Each match has the `license`, `start` and `end` (zero-based code points, end exclusive),
    `saved_bytes`, the `coverage` of the template's words, and the `differences` between expected
    and found wording. It is `confirmed` unless a version or meaning-changing word differs, or a
    negation precedes it. Case, punctuation and line breaks are ignored. Empty texts have no
    matches. IDs may be null or duplicated. Requires no shuffle.
    """
    templates = standard_templates() if templates is None else tuple(templates)
    for template in templates:
        if not any(cue in template.text.lower() for cue in cues):
            raise ValueError(f"a template of {template.license} has none of the cues")
    return_type = DataType.fromDDL(_MATCHES_SCHEMA)
    arrow_type = to_arrow_type(return_type)
    cue_pattern = "|".join(map(regex.escape, cues))

    @F.arrow_udf(return_type)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(templates, cues, min_coverage)
        for texts in batches:
            cue_mask = pc.match_substring_regex(
                texts, cue_pattern, ignore_case=True
            ).to_pylist()
            matches = (
                scanner.matches(text.as_py()) if has_cue else []
                for text, has_cue in zip(texts, cue_mask)
            )
            yield pa.array(matches, arrow_type)

    return docs.select(
        F.col(id_col).alias("doc_id"), scan(sanitize_text(text_col)).alias("matches")
    )


def _words(text: str) -> tuple[tuple[str, ...], list[tuple[int, int]]]:
    """Return lowercase words and version numbers with their spans, excluding stop words."""
    tokens = (
        (m[0].lower().removesuffix(".0"), m.span())
        for m in regex.finditer(_WORD_PATTERN, text)
    )
    filtered = [(word, span) for word, span in tokens if word not in _STOP_WORDS]
    return tuple(word for word, _ in filtered), [span for _, span in filtered]


def _make_compressor(dictionary: Sequence[str]) -> "zstandard.ZstdCompressor":
    """Build a compressor that searches every position, so even short license names match."""
    raw_dict = zstandard.ZstdCompressionDict(
        _encode_words(dictionary), zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTOPT,
        window_log=17,
        hash_log=11,
        chain_log=11,
        min_match=6,
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


def _encode_words(words: Sequence[str]) -> bytes:
    """Hash each word to six bytes, so compression reflects shared words rather than spelling."""
    return b"".join(xxhash.xxh3_64_digest(word.encode())[:6] for word in words)


class LicenseScanner:
    """Per-task license matcher with one compressor per template."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        cues: Sequence[str],
        min_coverage: float,
    ):
        self._licenses = [template.license for template in templates]
        self._wordings = [_words(template.text)[0] for template in templates]
        self._cue = regex.compile("|".join(map(regex.escape, cues)), regex.IGNORECASE)
        self._min_coverage = min_coverage
        self._reach = (
            2 * max(map(len, self._wordings), default=0) + _MAX_INSERTION_LENGTH
        )
        self._plain = _make_compressor(["\0" * 8])
        self._primed = [
            _make_compressor(template_words) for template_words in self._wordings
        ]
        self._needed = [
            _MIN_SAVINGS_RATIO * self._savings(template_words, [compressor])[0]
            for template_words, compressor in zip(self._wordings, self._primed)
        ]
        self._in_block = functools.lru_cache(_BLOCK_CACHE_SIZE)(self._in_block)

    def matches(self, text: str) -> list[dict]:
        """Return the best non-overlapping matches in `text`, sorted by start offset."""
        words, spans = _words(text)
        starts = [start for start, _ in spans]
        cue_indices = (
            bisect.bisect_left(starts, cue.start()) for cue in self._cue.finditer(text)
        )
        candidates = []
        # Blocks overlap enough that every statement is fully contained in at least one.
        for _, cue_group in itertools.groupby(
            cue_indices, key=lambda idx: idx // self._reach
        ):
            cue_group = list(cue_group)
            offset = max(cue_group[0] - self._reach, 0)
            for start, end, match in self._in_block(
                words[offset : cue_group[-1] + self._reach]
            ):
                candidates.append((offset + start, offset + end, match))

        selected, covered_indices = [], set()
        candidates.sort(
            key=lambda c: (not c[2]["confirmed"], -(c[1] - c[0]) * c[2]["coverage"])
        )
        for start, end, match in candidates:
            if covered_indices.isdisjoint(range(start, end)):
                covered_indices.update(range(start, end))
                negations = _NEGATIONS.intersection(
                    words[max(start - _NEGATION_WINDOW, 0) : start]
                )
                span = {"start": spans[start][0], "end": spans[end - 1][1]}
                selected.append(
                    match | span | {"confirmed": match["confirmed"] and not negations}
                )
        return sorted(selected, key=lambda match: match["start"])

    def ranking(self, block: Sequence[str]) -> list[tuple[int, int]]:
        """Return (bytes saved, index) for templates that meet the savings threshold, best first."""
        savings = enumerate(self._savings(block, self._primed))
        candidates = (
            (saved, idx)
            for idx, saved in savings
            if saved + _NOISE_BYTES >= self._needed[idx]
        )
        return sorted(candidates, reverse=True)

    def _savings(self, words: Sequence[str], compressors: Sequence) -> list[int]:
        # Pad so that a tiny block isn't stored uncompressed, which would hide any savings.
        data = _encode_words(words) + b" " * 64
        baseline_size = len(self._plain.compress(data))
        return [
            baseline_size - len(compressor.compress(data)) for compressor in compressors
        ]

    def _in_block(self, block: tuple[str, ...]) -> list[tuple[int, int, dict]]:
        """Return every match of the candidate templates with its word range (end exclusive)."""
        matches = []
        for saved_bytes, idx in self.ranking(block):
            remaining = list(block)
            metadata = {"license": self._licenses[idx], "saved_bytes": saved_bytes}
            while alignment := self._align(self._wordings[idx], remaining):
                start, end, details = alignment
                matches.append((start, end, metadata | details))
                remaining[start:end] = [""] * (end - start)
        return matches

    def _align(
        self, template_words: Sequence[str], block: list[str]
    ) -> tuple[int, int, dict] | None:
        """Align a template around the longest common run; return None if coverage is too low."""
        if (
            len(template_words) <= _NAME_WORDS
            and f" {' '.join(template_words)} " not in f" {' '.join(block)} "
        ):
            return None
        anchor = difflib.SequenceMatcher(
            None, block, template_words, False
        ).find_longest_match()
        margin = 0 if anchor.size == len(template_words) else _MAX_INSERTION_LENGTH
        offset = max(anchor.a - anchor.b - margin, 0)
        window = block[offset : anchor.a - anchor.b + len(template_words) + margin]
        opcodes = difflib.SequenceMatcher(
            None, template_words, window, False
        ).get_opcodes()
        equal_ranges = [
            (start, end) for tag, _, _, start, end in opcodes if tag == "equal"
        ]
        coverage = sum(end - start for start, end in equal_ranges) / len(template_words)
        if not equal_ranges or coverage < self._min_coverage:
            return None
        start = equal_ranges[0][0]
        end = equal_ranges[-1][1]
        changes = [
            (template_words[i1:i2], window[max(j1, start) : min(j2, end)])
            for tag, i1, i2, j1, j2 in opcodes
            if tag != "equal"
        ]
        return (
            offset + start,
            offset + end,
            {
                "coverage": coverage,
                "confirmed": not any(_changes_meaning(*change) for change in changes),
                "differences": [
                    {"expected": " ".join(expected), "found": " ".join(found)}
                    for expected, found in changes
                    if expected or found
                ],
            },
        )


def _changes_meaning(expected: Sequence[str], found: Sequence[str]) -> bool:
    """Check for a changed version or meaning-changing word, ignoring added (e.g. clause) numbers."""
    version_differs = any(word[0].isdigit() for word in expected)
    return version_differs or not _MEANING_CHANGING_WORDS.isdisjoint(
        [*expected, *found]
    )
