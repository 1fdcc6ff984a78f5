"""Testing search without judgements: a passage that a document holds should find that document."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import groupby

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    contains,
    count,
    count_distinct,
    explode,
    lit,
    posexplode,
    sequence,
    try_divide,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from citeloom.functions.arrow import apply_to_slices, apply_to_values
from citeloom.models.embedders import Embedder
from citeloom.operators.block_join import BlockLimits, block_join
from citeloom.operators.chunking import (
    CHUNK_LIST_SCHEMA,
    ChunkConfig,
    chunk_texts,
    explode_chunks,
)
from citeloom.operators.embedding import embed_questions, embed_searchable
from citeloom.operators.neighbours import DEFAULT_HITS, nearest
from citeloom.operators.relational import selective_join
from citeloom.sources.scratch import (
    materialize,
    materialize_and_count,
    observe_metrics_before_shuffle,
)

_CHUNK_KEY = ("doc_id", "chunk_no")


def search_documents(
    questions: DataFrame,
    documents: DataFrame,
    rule: ChunkConfig,
    embedder: Embedder,
    k: int = DEFAULT_HITS,
) -> DataFrame:
    """Chunk, embed and search (``doc_id``, ``text``) rows in one job, without storing an index."""
    chunks = embed_searchable(chunk_texts(documents, rule), "content", embedder)
    candidates = chunks.select(*_CHUNK_KEY, "content", "embedding")
    return nearest(embed_questions(questions, embedder), candidates, k, ties=_CHUNK_KEY)


def _match_questions_in_block(questions: pa.Table, documents: pa.Table) -> pa.Table:
    passages = set(questions["question"].to_pylist())
    doc_ids = documents["doc_id"].to_pylist()
    sources = defaultdict(list)
    if "" in passages:
        passages.remove("")
        sources[""] = doc_ids
    if passages:
        automaton = ahocorasick.Automaton()
        copies = defaultdict(list)
        for passage in passages:
            automaton.add_word(passage, passage)
        automaton.make_automaton()
        for doc_id, text in zip(doc_ids, documents["text"]):
            copies[text.as_py()].append(doc_id)
        for text, ids in copies.items():
            for passage in {passage for _, passage in automaton.iter(text)}:
                sources[passage] += ids
    found = questions.filter(
        pc.is_in(questions["question"], pa.array(sources.keys(), pa.string()))
    )
    # Only the first of equal questions takes the list, so a popular one doesn't multiply it.
    lists = [sources.pop(passage, []) for passage in found["question"].to_pylist()]
    return found.append_column(
        "doc_ids", pa.array(lists, pa.list_(documents["doc_id"].type))
    )


def find_quoted_questions(
    questions: DataFrame,
    documents: DataFrame,
    limits: BlockLimits = BlockLimits(),
    with_sources: bool = False,
) -> DataFrame:
    """The questions whose whole text occurs in some document, which is then a true source.

    Each document is read once for a whole block of questions (Aho and Corasick, 1975).
    ``with_sources`` gives a row for each block of documents that holds the question, with the
    ``doc_ids`` of its true sources there. Equal questions share them: one row lists them for all.
    """
    passages = questions.select("qid", "question").dropna()
    texts = documents.select("doc_id", "text").dropna()
    doc_ids = StructField("doc_ids", ArrayType(texts.schema["doc_id"].dataType))
    schema = (
        StructType([*passages.schema, doc_ids]) if with_sources else passages.schema
    )
    found = block_join(
        passages, texts, _match_questions_in_block, schema, ["doc_id"], limits
    )
    return found if with_sources else found.distinct()


def _extract_quotations(
    questions: DataFrame, documents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """From one pass: the quoted questions, and the documents cut down to the texts they quote."""
    found = materialize(find_quoted_questions(questions, documents, with_sources=True))
    excerpts = found.selectExpr("explode(doc_ids) AS doc_id", "question AS text")
    return found.select("qid", "question").distinct(), excerpts


def _filter_true_source_hits(
    hits: DataFrame, questions: DataFrame, documents: DataFrame
) -> DataFrame:
    paired = selective_join(hits.join(questions, "qid"), documents, "doc_id")
    return paired.where(contains("text", "question")).select(*hits.columns)


def _hit_rate(n_questions: int) -> Column:
    return try_divide(zeroifnull("n_found"), lit(n_questions)).alias("hit_rate")


def hit_rate(
    questions: DataFrame,
    documents: DataFrame,
    rule: ChunkConfig,
    embedder: Embedder,
    max_k: int = DEFAULT_HITS,
) -> DataFrame:
    """For each ``k``, the share of the quoted questions with a true source among their top hits."""
    quoted, n_questions = materialize_and_count(
        find_quoted_questions(questions, documents)
    )
    chunks = embed_searchable(chunk_texts(documents, rule), "content", embedder)
    candidates = chunks.select(*_CHUNK_KEY, "embedding")
    hits = nearest(
        embed_questions(quoted, embedder), candidates, max_k, ties=_CHUNK_KEY
    )
    found = (
        _filter_true_source_hits(hits, quoted, documents)
        .select("qid", explode(sequence("rank", lit(max_k))).alias("k"))
        .groupBy("k")
        .agg(count_distinct("qid").alias("n_found"))
    )
    every_k = pa.table({"k": pa.array(range(1, max_k + 1), pa.int32())})
    return (
        documents.sparkSession.createDataFrame(every_k)
        .join(found, "k", "left")
        .select(
            "k",
            lit(n_questions).cast("bigint").alias("n_questions"),
            zeroifnull("n_found").alias("n_found"),
            _hit_rate(n_questions),
        )
    )


def _chunk_text_by_rules(
    text: str | None, rules: Sequence[ChunkConfig]
) -> list[list[tuple[str, int]]]:
    """Chunk a text under several rules, which share its sentences if they share a tokenizer."""
    cuts = []
    for _, (first, *others) in groupby(rules, lambda rule: rule.tokenizer):
        measured = first.sentences(text)
        cuts += [rule.pack(measured) for rule in (first, *others)]
    return cuts


def _chunk_documents_by_rules(
    documents: DataFrame, rules: Sequence[ChunkConfig]
) -> DataFrame:
    """The chunks of all rules, from one pass; ``cell`` is the number of the rule.

    A document is sent once per rule, so a batch gives about its own size in chunks however many
    rules there are. Copies that follow each other still share their sentences.
    """
    chunk_list = DataType.fromDDL(CHUNK_LIST_SCHEMA)
    arrow_type = to_arrow_type(chunk_list)

    def cut_copies(texts: pa.Array, cells: pa.Array) -> pa.Array:
        cuts = []
        for text, copies in groupby(
            zip(texts.to_pylist(), cells.to_pylist()), lambda row: row[0]
        ):
            cuts += _chunk_text_by_rules(text, [rules[cell] for _, cell in copies])
        return pa.array(cuts, arrow_type)

    copies = documents.withColumn(
        "cell", explode(sequence(lit(0), lit(len(rules) - 1)))
    )
    chunks = apply_to_slices(cut_copies, chunk_list, "text", "cell")
    return explode_chunks(copies.select("doc_id", "cell", chunks.alias("chunks")))


def _sum_per_rule(amount: str, rules: Sequence[ChunkConfig]) -> str:
    """A SQL aggregate for the list of the sums of ``amount`` over each rule's chunks."""
    sums = (f"sum(if(cell = {cell}, {amount}, 0))" for cell in range(len(rules)))
    return f"array({', '.join(sums)})"


def _compute_rule_sizes(
    documents: DataFrame, rules: Sequence[ChunkConfig], counted: dict | None
) -> DataFrame:
    """Each rule's chunks and tokens. The texts are cut again only if they weren't ``counted``."""
    if counted is not None:
        sizes = pa.table({"cell": range(len(rules)), **counted})
        return documents.sparkSession.createDataFrame(sizes)

    def measure_cuts(text: str | None) -> list[list[int]]:
        return [
            [n_tokens for _, n_tokens in cut]
            for cut in _chunk_text_by_rules(text, rules)
        ]

    sizes = posexplode(apply_to_values(measure_cuts, "array<array<int>>", "text"))
    return (
        documents.select(sizes.alias("cell", "sizes"))
        .select("cell", explode("sizes").alias("n_tokens"))
        .groupBy("cell")
        .agg(count("*").alias("n_chunks"), F.sum("n_tokens").alias("total_tokens"))
    )


def compare_chunk_rules(
    questions: DataFrame,
    documents: DataFrame,
    rules: Sequence[ChunkConfig],
    embedder: Embedder,
    k: int = DEFAULT_HITS,
) -> DataFrame:
    """Per rule: the chunks and tokens that it would index, and its ``hit_rate`` at ``k``.

    All rules are searched in one join, in which each rule's chunks form one cell. The chunks are
    counted on their way into it, since they are too many to store.
    """
    chunks, tally = observe_metrics_before_shuffle(
        _chunk_documents_by_rules(documents, rules),
        n_chunks=_sum_per_rule("1", rules),
        total_tokens=_sum_per_rule("n_tokens", rules),
    )
    quoted, excerpts = _extract_quotations(questions, documents)
    quoted, n_questions = materialize_and_count(quoted)
    trials = (
        embed_questions(quoted, embedder)
        .withColumn("cell", explode(sequence(lit(0), lit(len(rules) - 1))))
        .selectExpr("struct(qid, cell) AS qid", "array(cell) AS cells", "embedding")
    )
    candidates = embed_searchable(chunks, "content", embedder).drop(
        "content", "n_tokens"
    )
    hits = nearest(trials, candidates, k, ties=_CHUNK_KEY).select("qid.*", "doc_id")
    true_hits = _filter_true_source_hits(hits, quoted, excerpts)
    found = true_hits.groupBy("cell").agg(count_distinct("qid").alias("n_found"))

    settings = pa.Table.from_pylist(
        [
            {"cell": no, "size": rule.size, "overlap": rule.overlap}
            for no, rule in enumerate(rules)
        ]
    )
    return (
        documents.sparkSession.createDataFrame(settings)
        .join(_compute_rule_sizes(documents, rules, tally()), "cell", "left")
        .join(found, "cell", "left")
        .select(
            col("size").cast("int").alias("chunk_size"),
            col("overlap").cast("int").alias("chunk_overlap"),
            zeroifnull("n_chunks").alias("n_chunks"),
            zeroifnull("total_tokens").alias("total_tokens"),
            _hit_rate(n_questions),
        )
    )
