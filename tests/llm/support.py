"""Synthetic text generators and reference implementations for testing the operators."""

import random
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

from cratemart.llm.secret_scan import RULES

_SYLLABLES = "ba ko ri mu ne sa lo vi ta pé gu ñe zü".split()
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, num_words):
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def replace_words(text, *positions, prefix="x"):
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def lower_ascii(text):
    """Lowercase only A-Z, treating None as an empty string."""
    return (text or "").translate(_TO_LOWER)


def split_words(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words, size):
    """Return all word n-grams of the given size."""
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def expected_near_duplicates(rows, threshold):
    """Compute the expected `find_near_duplicates` rows from exact pairwise Jaccard similarity."""
    shingles, inverted_index = {}, {}
    for doc_id, text in rows:
        words = split_words(lower_ascii(text))
        shingles[doc_id] = (
            set(word_ngrams(words, min(5, len(words)))) if words else set()
        )
        for shingle in shingles[doc_id]:
            inverted_index.setdefault(shingle, []).append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (a, b), overlap in overlaps.items():
        is_similar = Fraction(
            overlap, len(shingles[a]) + len(shingles[b]) - overlap
        ) >= Fraction(str(threshold))
        if is_similar and b not in groups[a]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n])) for n in shingles
    )


def secrets_in(text):
    """Find credential spans by running every rule's pattern on the text."""
    spans = [
        (rule.kind, *match.span())
        for rule in RULES
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_chars
    ]
    return sorted(spans, key=lambda span: span[1])


def has_python_operator(df):
    """Return whether the physical plan has an operator that runs Python on the executors."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
