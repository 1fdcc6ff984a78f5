"""A small test dataset consisting mostly of edge cases, with a few skewed keys.

All data is synthetic, including the questions, model responses and corrupt files.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from citeloom.sources.datasets import SCHEMAS
from tests.support.files import (
    make_docx,
    make_grayscale_image,
    make_pdf,
    make_text_pdf,
    make_zip,
)

START_TIME = datetime(2025, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}

_WORDS = "leave Leave pay travel badge café École 休暇 rule 25 days manager_x 3.14 über".split()
_EDGE_CASE_TEXTS = [
    None,
    "",
    " \t",
    "?!..",
    "a\u00a0b \n. c  . d\r\n",
    "{context} %s $1 \\",
    "😀e\u0301",
]
_URLS = ["hr/Leave rules.pdf"] * 3 + [
    "a.PDF",
    "x/a.pdf.bak",
    "x/é#1 (2).pdf",
    "plain",
    "d/",
    None,
]
_EDGE_CASE_VECTORS = [
    None,
    [],
    [1.0] * 127,
    [0.0] * 128,
    [-0.0] * 128,
    [None] + [1.0] * 127,
    [1.0] * 127 + [math.nan],
    [math.inf] + [1.0] * 127,
    [-math.inf] + [1.0] * 127,
]


def get_arrow_schema(table_name: str) -> pa.Schema:
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    return pa.schema((column, _ARROW_TYPES[data_type]) for column, data_type in columns)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = get_arrow_schema(table_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_dataset(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for table_name in SCHEMAS:
        write_table(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(output_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_response_body(content, finish_reason="stop", **fields) -> str:
    choice = {"message": {"content": content}, "finish_reason": finish_reason}
    return json.dumps({"choices": [choice], **fields})


_RESPONSE_BODIES = [
    make_response_body(
        "See [Leave_rules_pdf-1].", model="m", usage={"prompt_tokens": 7}
    ),
    make_response_body(
        "[a_PDF-0] [a_pdf-0] [a_PDF-0] [bad label-1] [é_1_2_pdf-3]", "length", model="m"
    ),
    make_response_body("", usage={"prompt_tokens": "7", "completion_tokens": 3}),
    make_response_body(' "quoted"\né😀 ', None, model=5),
    make_response_body(None, "content_filter"),
    make_response_body(12),
    make_response_body({"text": "nested"}),
    make_response_body("cut short")[:-3],
    make_response_body("with a tail") + " x",
    make_response_body("twice") + "," + make_response_body("twice"),
    make_response_body("closed early") + "]",
    f"[{make_response_body('in a list')}]",
    " \n" + make_response_body("padded") + "\n",
    '{"id": 1, "id": 1, ' + make_response_body("with a repeated key")[1:],
    '{"choices": []}',
    '{"choices": {"0": 1}}',
    '{"error": {"code": "rate_limit"}}',
    '{"error": {"code": 429}}',
    "{'choices': []}",
    "<html>Bad gateway</html>",
    "",
    None,
]

_FILES = {
    "a.pdf": make_text_pdf("Leave is 25 days .", "Ask your manager."),
    "copy/a b#1%20.pdf": make_text_pdf("Leave is 25 days .", "Ask your manager."),
    "long.pdf": make_text_pdf(
        *(f"Rule {n} applies to travel." for n in range(200)), "x7" * 700
    ),
    "hr/cut.pdf": make_text_pdf("lost")[:-20],
    "hr/locked.pdf": make_pdf(b"", trailer=b"/Encrypt 9 0 R"),
    "hr/scan.pdf": make_pdf(make_grayscale_image(b"ink")),
    "hr/word.pdf": make_docx(
        "<w:p><w:r><w:t>Pay</w:t><w:br/><w:t>day</w:t></w:r></w:p>"
    ),
    "other.zip": make_zip("notes.txt", "no document"),
    "page.html": b"<!DOCTYPE HTML><p>One<br>two &amp; three",
    "late.html": b" <html><p>taken for text",
    "blank.txt": b" \n\n",
    "empty.txt": b"",
    "junk.pdf": b"\xff\xfe\x00",
}

_HTML_PAGES = [
    None,
    "",
    "<title>a<p>b</title><P>One <B>bold</B><!-- <p> --> word<BR/>next<div>&lt;p&gt; &amp;lt;",
    "<script>if (a < b) x = '</p>'</script>1 < 2<a href='x>y'>link</a><style>p{}</style>&nbsp;",
]


class _RandomDataGenerator(random.Random):
    def __init__(self):
        super().__init__(5)
        self._numbers = np.random.default_rng(5)
        self._topics = self._numbers.standard_normal((4, 128)) / math.sqrt(128)

    def prose(self, n_words: int) -> str:
        separators = self.choices([" ", ". ", " .\n", "! "], [12, 2, 1, 1], k=n_words)
        return "".join(self.choice(_WORDS) + separator for separator in separators)

    def text(self) -> str | None:
        edge_case = self.choice(_EDGE_CASE_TEXTS)
        hot_text = "Leave is 25 days."
        random_text = self.prose(12)
        return self.choice(
            [edge_case, hot_text, random_text, self.prose(self.choice([3, 400]))]
        )

    def vector(self) -> list | None:
        noise = self._numbers.standard_normal(128) * self.choice([0.015, 0.04])
        perturbed = (self._topics[self.randrange(4)] + noise).tolist()
        return self.choice(
            [
                self.choice(_EDGE_CASE_VECTORS),
                self._topics[0].tolist(),
                perturbed,
                perturbed,
            ]
        )

    def chunk(self) -> tuple:
        return (
            self.choice(_URLS),
            self.choice([None, 0, 1, 2, 3, 2**31 - 1]),
            self.text(),
        )

    def key(self, upper_bound: int) -> int:
        return 1 if self.random() < 1 / 3 else self.randrange(-2, upper_bound)

    def log(self, rows: list[tuple], key_slice: slice) -> list[tuple]:
        """Deduplicate rows by key, add a third as many exact duplicates, and shuffle the result."""
        unique_rows = list({row[key_slice]: row for row in rows}.values())
        with_duplicates = unique_rows + self.choices(
            unique_rows, k=len(unique_rows) // 3
        )
        return self.sample(with_duplicates, len(with_duplicates))


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator()

    def timestamp_at(minutes: float) -> datetime:
        return START_TIME + timedelta(minutes=minutes)

    change_types = [
        "insert",
        "delete",
        "update_preimage",
        "update_postimage",
        "update_postimage",
    ]
    commits = [
        (rng.key(90), rng.choice(change_types), rng.randrange(1, 6)) for _ in range(120)
    ]
    changes = rng.log([(*commit, *rng.chunk()) for commit in commits], slice(3))
    distances = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        0.25,
        0.25,
        0.5,
        0.7,
        0.9,
        0.95,
        1e300,
    ]
    hits = [(rng.key(45), rng.key(90), rng.choice(distances)) for _ in range(700)]
    replies = [
        (rng.key(45), rng.randrange(1, 9), timestamp_at(n), status, body)
        for n, status in enumerate([200, 200, 200, 429, None])
        for body in _RESPONSE_BODIES
    ]
    urls = [url for url in _URLS if url] + ["new.pdf"]
    sections = [(rng.choice(urls), rng.randrange(3000), rng.text()) for _ in range(60)]
    staged_keys = [
        (rng.choice(urls[:5] + urls[-1:]), rng.randrange(5)) for _ in range(20)
    ]
    documents = [
        *_EDGE_CASE_TEXTS,
        "word " * 1200,
        "x7" * 700,
        *(rng.prose(n * 90) for n in range(12)),
    ]
    incoming_files = {
        "a.pdf": make_text_pdf("Leave is 30 days."),
        "long.pdf": b"\xff",
        "new.pdf": b"new",
    }
    incoming_files |= {
        "hr/cut.pdf": make_text_pdf("Found again."),
        "page.html": _FILES["page.html"],
    }
    file_drops = [("a.pdf", b"superseded"), *incoming_files.items()]
    return {
        "raw_files": [
            (path, START_TIME, len(content), content)
            for path, content in _FILES.items()
        ],
        "file_drops": [
            (p, START_TIME, len(c), c, timestamp_at(n))
            for n, (p, c) in enumerate(file_drops)
        ]
        * 2,
        "doc_sections": rng.log([*sections, ("only nulls", 0, None)], slice(2)),
        "doc_chunks": [(key, *rng.chunk()) for key in range(-2, 80)],
        "staged_chunks": rng.log(
            [
                (*key, rng.text(), rng.choice([None, None, 3, 500]))
                for key in staged_keys
            ],
            slice(2),
        ),
        "chunk_changes": [
            (key, *row, op, version, timestamp_at(version))
            for key, op, version, *row in changes
        ],
        "chunk_vectors": [(key, rng.vector()) for key in range(4, 90)],
        "questions": rng.log(
            [
                (qid, timestamp_at(qid % 7), rng.text(), rng.vector())
                for qid in range(-2, 40)
            ],
            slice(1),
        ),
        "test_questions": [(qid, rng.text(), rng.vector()) for qid in range(25)],
        "search_hits": rng.log(hits, slice(2)),
        "relevance_labels": [
            (*hit[:2], rng.choice([None, -1, 0, 0, 1, 2]))
            for hit in rng.choices(hits, k=300)
        ],
        "chat_replies": rng.log(replies, slice(2)),
        "documents": list(enumerate([*documents, documents[-1], documents[-1]])),
        "benchmark": list(
            enumerate([*(text[40:160] for text in documents[-6:]), "absent", "?!"])
        ),
        "pages": [(page_id, None, html) for page_id, html in enumerate(_HTML_PAGES)],
    }
