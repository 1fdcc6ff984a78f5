"""Small synthetic corpora for tests."""

import random
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the jobs also use for intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "score verdict row node parent size key lot fraction shard slot start ids rank count "
    "n_tokens _range _place words item_id address"
).split()

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
            **dict.fromkeys(COLLIDING_COLUMN_NAMES, pa.string()),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

SYLLABLES = {
    "aa": "ka mi to ra lu ne so pi".split(),
    "bb": "sch ung ber öt ich keit äl zw".split(),
}
TOXIC_WORD = "dunderhead"


def prose(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate seeded random text in a synthetic language."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def fold(doc_id: int, n_folds: int) -> int:
    """Return the fold that the queries assign to a document."""
    return zlib.crc32(str(doc_id).encode()) % n_folds


BENCHMARK_ITEM = prose(900, 30)
TOXIC_IDS = range(100, 115)
CLEAN_IDS = range(115, 170)

EDGE_CASE_TEXTS = {
    -(2**63): "The lowest id.",
    1: None,
    2: "",
    3: " \t\n\v\f\r",
    4: "12 + 34 = ?!",
    5: "İSTANBUL ΣΑΣ é 休暇は二十五日です。😀 a b\x00c it's <|endoftext|>",
    6: prose(6, 30_000),
    7: "kami" * 3_000,
    8: prose(8, 200),
    9: prose(8, 200).upper(),
    10: prose(8, 199) + " changed",
    11: f"{prose(11, 50)} {BENCHMARK_ITEM} {prose(12, 50)}",
    2**63 - 1: "The highest id.",
}


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with nulls, blank and long texts, duplicate texts and rows, and name collisions."""
    texts = dict(EDGE_CASE_TEXTS)
    texts |= {
        doc_id: prose(doc_id, 60, "bb" if doc_id % 2 else "aa")
        for doc_id in (*TOXIC_IDS, *CLEAN_IDS)
    }
    for doc_id in TOXIC_IDS:
        words = texts[doc_id].split()
        texts[doc_id] = " ".join(
            [*words[:20], f"{TOXIC_WORD},", *words[20:40], TOXIC_WORD, *words[40:]]
        )
    documents = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": ("bb" if doc_id % 2 else "aa") if 100 <= doc_id < 170 else None,
            "source": (None, "web", "web", "books")[doc_id % 4],
            "n_chars": text and len(text) or None,
            **dict.fromkeys(COLLIDING_COLUMN_NAMES, "mine"),
        }
        for doc_id, text in texts.items()
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in TOXIC_IDS)}
        for doc_id in (*TOXIC_IDS, *CLEAN_IDS)
    ]
    edge_case_labels = [
        {"doc_id": 1, "toxic": 0},
        {"doc_id": 6},
        {"toxic": 1},
        {"doc_id": 0, "toxic": 1},
    ]
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [3e38, 1.0],
    ]
    vectors = [
        [1.0, 0.5],
        *invalid_vectors,
        [0.0, 0.0],
        [-1.0, -0.001],
        [0.5],
        [],
        *[[0.25, 0.25]] * 45,
    ]
    embeddings = [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(vectors)
    ]
    return {
        "documents": [*documents, documents[-1], {"text": prose(13, 20)}],
        "labels": [*labels, labels[0], *edge_case_labels],
        "benchmark": [
            *[{"item_id": 0, "text": BENCHMARK_ITEM}] * 2,
            {"item_id": 1},
            {"text": "ka"},
        ],
        "embeddings": [
            *embeddings,
            embeddings[0],
            {"embedding": [9.0, 9.0]},
            {"vec_id": 100},
        ],
    }


def write_corpus(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write a corpus directory. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str, name: str = "documents") -> list[dict]:
    """Read a corpus table as a list of dicts."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def make_documents_df(spark, texts, id_column: str = "doc_id"):
    """Create a DataFrame of texts with sequential ids starting at 0."""
    return spark.createDataFrame(
        pa.table({id_column: range(len(texts)), "text": texts})
    )
