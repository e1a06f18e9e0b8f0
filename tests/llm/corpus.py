"""Synthetic test documents and brute-force reference implementations of the document comparison operators."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq

from curbside.sources.tables import inline_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "naïve 日本語 🙂",
    "\x00",
    "a" * 3000,
    "a" * 3000,
    "To be. " * 300,
]

# Column names the operators use internally.
COLLIDING_COLUMNS = (
    "block copy digest document group label lot row score spans start weight".split()
)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random pseudo-words mixed with frequent stop words."""
    syllables = "ka ri mo tu é lé sha ne do vi ßa or un pe".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )
    return " ".join(
        rng.choice(["the", "of", "and"]) if rng.random() < 0.25 else word
        for word in words
    )


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions to ``text``."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def make_documents_df(spark, rows, clashing: bool = False):
    """Build a ``doc_id, text`` DataFrame, optionally adding columns with colliding or dotted names."""
    df = inline_table(spark, rows, "doc_id long, text string").coalesce(2)
    return (
        df.selectExpr(
            "*", *(f"'extra' AS `{name}`" for name in [*COLLIDING_COLUMNS, "a.b"])
        )
        if clashing
        else df
    )


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in ``data_dir`` as row tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def shingles(text: str | None, shingle_size: int) -> frozenset:
    """Return the set of word shingles in ``text`` (reference implementation)."""
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size, 0) + 1)
        if words
    )


def jaccard_links(
    rows: list[tuple], shingle_size: int, threshold: float
) -> dict[tuple[int, int], tuple[int, int]]:
    """Map each pair of row indices meeting the Jaccard threshold to its intersection and union sizes."""
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    inverted_index = defaultdict(list)
    links = {}
    for i, shingle_set in enumerate(shingle_sets):
        for j, intersection_size in Counter(
            j for shingle in shingle_set for j in inverted_index[shingle]
        ).items():
            union_size = len(shingle_set) + len(shingle_sets[j]) - intersection_size
            if (
                2 * intersection_size >= threshold * union_size
                and intersection_size >= Fraction(str(threshold)) * union_size
            ):
                links[j, i] = intersection_size, union_size
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    return links


def jaccard_classes(
    rows: list[tuple], shingle_size: int, threshold: float
) -> list[tuple]:
    """Return each row's ID, its shingle count, and the minimum ID in its connected component."""
    components = [{index} for index in range(len(rows))]
    for left, right in jaccard_links(rows, shingle_size, threshold):
        if components[left] is not components[right]:
            components[left] |= components[right]
            for index in list(components[right]):
                components[index] = components[left]
    member_ids = (
        [rows[index][0] for index in members if rows[index][0] is not None]
        for members in components
    )
    return [
        (doc_id, len(shingles(text, shingle_size)), min(ids, default=None))
        for (doc_id, text), ids in zip(rows, member_ids)
    ]


def repeated_spans(rows: list[tuple], window_size: int) -> list[list[tuple[int, int]]]:
    """Return each row's maximal byte spans covered by windows that also occur in a document with a lower ID."""
    encoded_docs = [
        (doc_id, (text or "").encode() if doc_id is not None else b"")
        for doc_id, text in rows
    ]
    min_id_by_window = {}
    for doc_id, data in sorted(encoded_docs, key=lambda row: row[0] or 0):
        for offset in range(len(data) - window_size + 1):
            min_id_by_window.setdefault(data[offset : offset + window_size], doc_id)
    result = []
    for doc_id, data in encoded_docs:
        spans = []
        for offset in range(len(data) - window_size + 1):
            if min_id_by_window[data[offset : offset + window_size]] < doc_id:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= offset else offset,
                        offset + window_size,
                    )
                )
        result.append(spans)
    return result
