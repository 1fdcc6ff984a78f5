"""Keep a searchable copy of a document folder, and answer questions from it with citations.

Models are selected through the Spark configuration; see ``citeloom.models.configured``.
"""

from __future__ import annotations

import argparse
import pkgutil
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from citeloom.models.chat import MAX_REPLY_TOKENS
from citeloom.models.configured import get_chat_model, get_embedder
from citeloom.models.tokenizers import SubwordTokenizer
from citeloom.operators.chunking import ChunkConfig
from citeloom.operators.neighbours import DEFAULT_HITS
from citeloom.operators.relational import filter_url_like, preview
from citeloom.parsers import Parser
from citeloom.plans.knowledge_base import KnowledgeBase, Locations
from citeloom.session import build_session
from citeloom.sources.files import PDF_GLOB, scan_files


def _run_refresh(base: KnowledgeBase, args: argparse.Namespace) -> None:
    if args.changed:
        files = scan_files(base.spark, args.folder, args.pattern, args.recursive)
        base.replace_changed_files(files)
    base.refresh(args.folder, args.pattern, args.recursive)
    _run_status(base, args)


def _run_status(base: KnowledgeBase, _args: argparse.Namespace) -> None:
    print(f"files loaded: {base.raw.read().count()}")
    print(f"unreadable file versions: {base.failures.read().count()}")
    print(f"chunks: {base.chunks.read().count()}")
    print(f"chunks indexed: {base.index().entries().count()}")


def _run_show(base: KnowledgeBase, args: argparse.Namespace) -> None:
    table = getattr(base, args.table)
    df = table.read().withColumnRenamed("path", "url")
    sort_cols = [name for name in ("url", "chunk_no") if name in df.columns]
    preview(filter_url_like(df, args.like), args.rows, sort_cols).show(args.rows, 80)


def _answers(
    base: KnowledgeBase, questions: DataFrame, args: argparse.Namespace
) -> DataFrame:
    model = get_chat_model(base.spark, base.rule.tokenizer)
    return base.answer(
        questions, model, args.hits, n_probe=args.probes, max_tokens=args.max_tokens
    )


def _run_ask(base: KnowledgeBase, args: argparse.Namespace) -> None:
    question = base.spark.createDataFrame(
        [(0, args.question)], "qid bigint, question string"
    )
    response = _answers(base, question, args).first()
    if response.error is not None:
        raise SystemExit(f"the model gave no answer: {response.error}")
    print(f"{response.answer}\n\nSources: {response.sources}")


def _run_answer(base: KnowledgeBase, args: argparse.Namespace) -> None:
    questions = base.spark.read.parquet(args.questions)
    _answers(base, questions, args).write.parquet(args.output)


def _run_withdraw(base: KnowledgeBase, args: argparse.Namespace) -> None:
    print(f"files withdrawn: {base.withdraw(col('path').like(args.like))}")


def _run_sql(base: KnowledgeBase, args: argparse.Namespace) -> None:
    for name in ("raw", "chunks", "failures"):
        getattr(base, name).read().createOrReplaceTempView(name)
    base.spark.sql(args.statement).show(args.rows, 80)


def _parse_n_probe(value: str) -> int | str:
    return value if value == "auto" else int(value)


def _resolve_parser_option(value: str) -> tuple[str, Parser]:
    format_name, _, import_path = value.partition("=")
    return format_name, pkgutil.resolve_name(import_path)


def _build_arg_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="citeloom", description=__doc__.partition("\n")[0]
    )
    parser.add_argument(
        "--root", required=True, help="the folder of all tables and indexes"
    )
    parser.add_argument(
        "--index", default="default", help="the index's name; one per embedder"
    )
    parser.add_argument(
        "--vocabulary", help="the SentencePiece model that measures chunks"
    )
    parser.add_argument(
        "--parser",
        type=_resolve_parser_option,
        action="append",
        default=[],
        metavar="FORMAT=MODULE:FUNCTION",
        help="read files of a format with your own function",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    refresh = subparsers.add_parser(
        "refresh", help="load, chunk and index a folder's new files"
    )
    refresh.add_argument("folder")
    refresh.add_argument(
        "--pattern", default=PDF_GLOB, help="a glob for the file names"
    )
    refresh.add_argument("--recursive", action="store_true", help="include subfolders")
    refresh.add_argument(
        "--changed", action="store_true", help="also redo files changed in place"
    )
    refresh.set_defaults(run=_run_refresh)

    ask = subparsers.add_parser("ask", help="print the answer to one question")
    ask.add_argument("question")
    ask.set_defaults(run=_run_ask)

    answer = subparsers.add_parser("answer", help="answer a whole table of questions")
    answer.add_argument("questions", help="a Parquet table with qid and question")
    answer.add_argument("output", help="a new folder for the answers")
    answer.set_defaults(run=_run_answer)

    for subparser in (ask, answer):
        subparser.add_argument(
            "--hits", type=int, default=DEFAULT_HITS, help="chunks per prompt"
        )
        subparser.add_argument(
            "--probes", type=_parse_n_probe, help="cells to search: a number or auto"
        )
        subparser.add_argument("--max-tokens", type=int, default=MAX_REPLY_TOKENS)

    withdraw = subparsers.add_parser(
        "withdraw", help="remove files, their chunks and their vectors"
    )
    withdraw.add_argument("like", help="a SQL pattern for the files' paths")
    withdraw.set_defaults(run=_run_withdraw)

    sql = subparsers.add_parser("sql", help="query the tables raw, chunks and failures")
    sql.add_argument("statement")
    sql.add_argument("--rows", type=int, default=20)
    sql.set_defaults(run=_run_sql)

    show = subparsers.add_parser("show", help="print the first rows of a table")
    show.add_argument("table", choices=["raw", "chunks", "failures"])
    show.add_argument("--like", default="%", help="a SQL pattern for the file's path")
    show.add_argument("--rows", type=int, default=10)
    show.set_defaults(run=_run_show)

    subparsers.add_parser("status", help="count the rows of each table").set_defaults(
        run=_run_status
    )
    compact = subparsers.add_parser(
        "compact", help="fold chunks and index into one batch each"
    )
    compact.set_defaults(run=lambda base, _args: base.compact())
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_arg_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    locations = Locations.under(args.root, args.index)
    chunk_config = ChunkConfig(SubwordTokenizer(args.vocabulary))
    base = KnowledgeBase(
        spark, locations, get_embedder(spark), chunk_config, dict(args.parser)
    )
    try:
        args.run(base, args)
    except FileNotFoundError as error:
        raise SystemExit(f"{error}; run refresh first") from error
