"""Small synthetic corpora and brute-force reference implementations of the corpus operators."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from fitloom.sources.tables import create_small_table
from tests.support import write_tables

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "nul\x00 byte",
    "É é\u00a0x \u2003 😀 \ufeff",
]
EDGE_CASE_TEXTS += ["x" * 5000, "ab " * 900]
COLLIDING_COLUMNS = [
    "to",
    "size",
    "count",
    "key",
    "n",
    "n_words",
    "kept",
    "spans",
    "score",
    "host",
    "target",
    "a.b",
    "document",
]


def generate_text(seed: int, n_words: int, vocab_size: int = 3000) -> str:
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "aeinorstué")
    return " ".join(
        str(int(vocab_size ** rng.random()) + 99).translate(digit_to_letter)
        for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_mixed_corpus() -> list[tuple]:
    """Build (ID, text) rows with exact and near duplicates, a shared passage, edge cases, and null or repeated IDs."""
    passage = generate_text(1, 120)
    texts = [generate_text(seed, 20 + 7 * seed) for seed in range(10, 40)]
    texts += [
        apply_random_edits(text, seed % 6, seed) for seed, text in enumerate(texts[::2])
    ]
    texts += [
        f"{generate_text(seed, seed % 30)}\n{passage}  {generate_text(-seed, seed % 20)}"
        for seed in range(100, 140)
    ]
    texts += [
        texts[5].upper(),
        generate_text(2, 30_000),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[3:],
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -3))
    return [
        *rows,
        (500, generate_text(3, 90)),
        (500, generate_text(3, 90)),
        (500, generate_text(4, 90)),
        (None, passage),
        (None, generate_text(5, 99)),
    ]


def make_dataframe(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal column names."""
    df = create_small_table(spark, rows, schema).repartition(3)
    return df.selectExpr(
        "*",
        *(f"'own' AS `{name}`" for name in COLLIDING_COLUMNS if name not in df.columns),
    )


def write_corpus(output_dir, rows, **tables) -> str:
    """Write a documents table from (ID, text[, lang[, source]]) rows plus any extra tables; return the directory."""
    documents = [
        dict(
            zip(DOCUMENT_SCHEMA.names, row, strict=False),
            n_chars=row[1] and len(row[1]) or None,
        )
        for row in rows
    ]
    return write_tables(
        output_dir, documents=pa.Table.from_pylist(documents, DOCUMENT_SCHEMA), **tables
    )


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_rows_equal(df, expected) -> None:
    """Assert that the DataFrame contains exactly the expected rows, including duplicates, in any order."""
    actual = Counter(map(tuple, df.collect()))
    expected = Counter(expected)
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"


def sha256_hex(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, window_size: int) -> list:
    return [
        items[start : start + window_size]
        for start in range(len(items) - window_size + 1)
    ]


def find_covered_positions(items, window_size: int, predicate) -> set[int]:
    """Return the positions covered by windows that satisfy ``predicate``."""
    starts = (
        start
        for start, window in enumerate(sliding_windows(items, window_size))
        if predicate(window)
    )
    positions, prev_end = set(), 0
    for start in starts:
        positions.update(range(max(start, prev_end), start + window_size))
        prev_end = start + window_size
    return positions


def expected_near_duplicate_rows(
    rows, shingle_size: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    """Return (ID, shingle count, minimum ID in connected component, degree) rows using all-pairs Jaccard similarity."""
    sequences = [tuple(split_words(lowercase_ascii(text))) for _, text in rows]
    shingle_sets = [
        set(sliding_windows(words, min(shingle_size, len(words)))) if words else set()
        for words in sequences
    ]
    neighbors = defaultdict(set)
    for left, left_set in enumerate(shingle_sets):
        for right, right_set in enumerate(shingle_sets[:left]):
            overlap = (
                len(left_set & right_set)
                if min(len(left_set), len(right_set)) * 100
                >= threshold_pct * max(len(left_set), len(right_set))
                else 0
            )
            if overlap and 100 * overlap >= threshold_pct * (
                len(left_set) + len(right_set) - overlap
            ):
                neighbors[left].add(right)
                neighbors[right].add(left)
    results = []
    for i, (doc_id, _) in enumerate(rows):
        component, frontier = set(), {i}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbors[member] for member in frontier)) - component
            )
        min_id = min({rows[member][0] for member in component} - {None}, default=None)
        results.append((doc_id, len(shingle_sets[i]), min_id, len(neighbors[i])))
    return results


def expected_contamination_rows(rows, items, ngram_size: int = 13) -> list[tuple]:
    """Return (ID, word count, matched word count, item IDs, contaminated) rows using exhaustive n-gram lookup."""

    def tokenize(text):
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        for ngram in sliding_windows(
            tokenize(text), max(1, min(ngram_size, len(tokenize(text))))
        ):
            ngram_index[ngram].add(item_id)
    results, lengths = [], set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set().union(
            *(
                find_covered_positions(words, length, ngram_index.__contains__)
                for length in lengths
            )
        )
        ids = {
            item
            for length in lengths
            for ngram in sliding_windows(words, length)
            for item in ngram_index.get(ngram, ())
        }
        ids_csv = ",".join(sorted(map(str, ids - {None})))
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                ids_csv,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return results
