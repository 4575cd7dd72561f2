"""Generate training examples for an unlabeled corpus by inserting synthetic PII into its text.

All values are random. Hard negatives such as versions, dates and prices are inserted without a
label, so that the model learns to distinguish PII from ordinary numbers.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from playmart.llm.columns import apply_row_udf
from playmart.llm.pii import SPANS_TYPE
from playmart.llm.pii_features import ANCHOR
from playmart.llm.pii_patterns import Span

# In a template, # is a random digit and {name} is a placeholder filled by `_fill_placeholder`.
_PII_TEMPLATES = {
    "email": (
        "{word}@{word}.{domain}",
        "{word}.{number}@{word}#.{word}.{domain}",
        "{word}_{word}@{word}-{word}.{domain}",
        "{word}.{word} @ {word}.{domain}",
        "{word} [at] {word} [dot] {domain}",
        "{word}.{number}(at){word}.{domain}",
        "{word} at {word} dot {domain}",
    ),
    "ip": (
        "{byte}.{byte}.{byte}.{byte}",
        "{byte}[.]{byte}[.]{byte}[.]{byte}",
        "2###:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "3### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+## ### #######",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
    ),
    "national_id": ("###-##-####",),
    "name": ("{title} {Word}", "{title} {Word} {Word}"),
    "address": ("{number} {Word} {street}", "{number} {Word} {Word} {street}"),
}
_HARD_NEGATIVE_TEMPLATES = (
    "{number}",
    "19##",
    "20##",
    "########",
    "version #",
    "Version #.#",
    "{WORD}-{WORD} #.#",
    "v#.##.#",
    "#.#.####.###",
    "20##-0#-1#",
    "1#.0#.20##",
    "1#:3#:2#",
    "19##-20##",
    "${number}.##",
    "#,###,###",
    "{number}%",
    "{number} + {number} = {number}",
    "{number} {number} {number} {number}",
    "({number})",
    "{number} {Word}",
    "978-#-###-#####-#",
    "{word}{number}",
    "@{word}",
    "dot",
    "{digest}",
    '{word} = "{digest}"',
)
_PLACEHOLDER_VALUES = {
    "domain": ("com", "org", "net", "edu", "io", "de", "fr", "es"),
    "title": (
        "Mr.",
        "Mrs.",
        "Ms.",
        "Dr.",
        "Dr",
        "Prof.",
        "Herr",
        "Frau",
        "Mme",
        "Sr.",
        "Sra.",
    ),
    "street": ("Street", "Avenue", "Road", "Lane", "Drive", "Boulevard"),
}
_FALLBACK_WORDS = ("the", "rest", "of", "it", "was", "written", "at", "night")
_CONTEXT_WORDS = 8


def generate_synthetic_examples(docs: DataFrame, count: int = 1500) -> DataFrame:
    """Deterministically generate ``count`` rows, each with a short ``text`` and its ``spans``.

    Passages come from up to ``count`` documents, sampled by a hash of their id. Words that could be
    PII are removed. A fallback sentence is used if there are no usable documents.
    """
    texts = docs.filter("text IS NOT NULL").select(
        xxhash64("doc_id").alias("draw"), "text"
    )
    oversampled = texts.filter(
        col("draw") / 2.0**64 + 0.5 <= 2 * count / max(docs.count(), 1)
    )
    words = apply_row_udf(_sample_passage, "array<string>", "draw", "text")
    passages = oversampled.select("draw", words.alias("words"))
    sample = [
        row.words for row in passages.orderBy("draw", "words").limit(count).collect()
    ] or [[]]
    rows = [
        _generate_example(random.Random(n), sample[n % len(sample)])
        for n in range(count)
    ]
    return docs.sparkSession.createDataFrame(rows, f"text string, spans {SPANS_TYPE}")


def _sample_passage(draw: int, text: str) -> list[str]:
    words = [
        word for word in text.split() if len(word) <= 40 and not ANCHOR.search(word)
    ]
    start = draw % max(len(words) - _CONTEXT_WORDS, 1)
    return words[start : start + _CONTEXT_WORDS]


def _generate_example(rng: random.Random, words: list[str]) -> tuple[str, list[Span]]:
    vocab = re.findall(r"[^\W\d_]{2,}", " ".join(words).lower()) or _FALLBACK_WORDS
    items: list[tuple[str | None, str]] = [
        (None, word) for word in words or _FALLBACK_WORDS
    ]
    for _ in range(rng.randint(1, 3)):
        kind = rng.choice([*_PII_TEMPLATES, "email", "card", "phone", *[""] * 7])
        template = rng.choice(_PII_TEMPLATES.get(kind, _HARD_NEGATIVE_TEMPLATES))
        value = re.sub(
            r"#|\{(\w+)\}", lambda m: _fill_placeholder(rng, m[1], vocab), template
        )
        items.insert(rng.randint(0, len(items)), (kind, value))
    text, spans = "", []
    for kind, value in items:
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        noise = rng.choice("!#$%&*") * rng.randint(2, 3)
        text += value + (
            "" if kind is None else rng.choice(["", "", "", ".", ",", " |", noise])
        )
        text += rng.choice("        \n")
    return text, spans


def _fill_placeholder(rng: random.Random, name: str | None, words: list[str]) -> str:
    match name:
        case None:
            return rng.choice(string.digits)
        case "word":
            return rng.choice(words)
        case "Word":
            return rng.choice(words).capitalize()
        case "WORD":
            return rng.choice(words).upper()
        case "number":
            return str(rng.randrange(10 ** rng.randint(1, 4)))
        case "byte":
            return str(rng.randrange(256))
        case "hex":
            return f"{rng.getrandbits(16):x}"
        case "digest":
            digest = rng.randbytes(rng.choice([16, 20, 32])).hex()
            return rng.choice([digest, digest.upper()])
    return rng.choice(_PLACEHOLDER_VALUES[name])
