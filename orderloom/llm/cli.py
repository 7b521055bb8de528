"""The corpus tools as commands that read one folder and write a new one.

Commands that filter or edit documents write all columns they read, so they chain in any order,
and a chain that stops goes on from its last finished folder. No command overwrites anything.
"""

from __future__ import annotations

from argparse import (
    ArgumentDefaultsHelpFormatter,
    ArgumentParser,
    BooleanOptionalAction,
    Namespace,
)
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import (
    credentials,
    decontamination,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    substrings,
    web_archive,
)
from orderloom.llm.tables import repartition_if_small
from orderloom.session import build_session
from orderloom.sources.files import Folder


def filter_quality(spark: SparkSession, args: Namespace) -> None:
    """Learn rules from labelled documents, print them, and keep the documents that pass."""
    docs = _read_input(spark, args)
    labels = spark.read.parquet(args.labels)
    rules = quality_rules.learn_quality_rules(docs, labels, args.max_examples)
    for rule in rules:
        print(rule)
    quality_rules.drop_low_quality(docs, rules).write.parquet(args.output)


def score_quality(spark: SparkSession, args: Namespace) -> None:
    """Write each document's id and the vote of its nearest labelled neighbours."""
    docs = _read_input(spark, args)
    labels = spark.read.parquet(args.labels)
    model = quality_classifier.fit_neighbours(docs, labels, args.max_examples)
    quality_classifier.score_quality(docs, model).write.parquet(args.output)


def drop_near_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Keep one document of each group of near duplicates."""
    kept = simhash.drop_near_duplicates(
        _read_input(spark, args), args.shingle_words, args.max_distance
    )
    kept.write.parquet(args.output)


def remove_repeats(spark: SparkSession, args: Namespace) -> None:
    """Cut long passages that occur more than once out of all documents."""
    _write_edited(
        substrings.with_deduplicated_text(_read_input(spark, args), args.window), args
    )


def decontaminate(spark: SparkSession, args: Namespace) -> None:
    """Keep the documents that quote no test item."""
    items = spark.read.parquet(args.benchmark)
    if not {"question", "answer"} <= set(items.columns):
        items = decontamination.split_items(items)
    criteria = decontamination.LeakCriteria(min_terms=args.min_terms)
    kept = decontamination.drop_contaminated(_read_input(spark, args), items, criteria)
    kept.write.parquet(args.output)


def mask_secrets(spark: SparkSession, args: Namespace) -> None:
    """Mask secrets, and the accounts and hosts that belong to them."""
    _write_edited(
        credentials.mask_secrets(_read_input(spark, args), args.max_gap), args
    )


def sanitise(spark: SparkSession, args: Namespace) -> None:
    """Mask personal data, and generalise or remove the terms that give it away."""
    policy = personal_data.Policy(
        args.max_disclosure,
        protected_terms=tuple(args.protect),
        everywhere=args.everywhere,
    )
    _write_edited(personal_data.sanitise(_read_input(spark, args), policy), args)


def pack(spark: SparkSession, args: Namespace) -> None:
    """Write training sequences of token ids, with similar documents side by side."""
    pieces = packing.pack_documents(
        _read_input(spark, args), args.tokenizer, args.end_id, args.length
    )
    packing.assemble_sequences(pieces, args.pad_id, args.length).write.parquet(
        args.output
    )


def shard(spark: SparkSession, args: Namespace) -> None:
    """Write equal shards whose files a filter on any of some columns can skip."""
    sharded = sharding.assign_shards(
        spark.read.parquet(args.input), args.by, args.shards, args.balance
    )
    sharding.write_shards(sharded, args.output)


def archive(spark: SparkSession, args: Namespace) -> None:
    """Write pages with page_id, url and html to WARC archives, each repeated payload once."""
    if Folder(spark, args.output).names("*", last=1):
        raise FileExistsError(f"{args.output} already exists")
    web_archive.archive_pages(_read_input(spark, args), args.output)


def restore(spark: SparkSession, args: Namespace) -> None:
    """Turn the archives that `archive` wrote back into a table of pages."""
    web_archive.restore_pages(spark, args.input).write.parquet(args.output)


def _read_input(spark: SparkSession, args: Namespace) -> DataFrame:
    return repartition_if_small(spark.read.parquet(args.input))


def _write_edited(docs: DataFrame, args: Namespace) -> None:
    if "n_chars" in docs.columns:
        docs = docs.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    docs.write.parquet(args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="orderloom.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[SparkSession, Namespace], None],
    ) -> Callable[..., object]:
        own = commands.add_parser(
            run.__name__.replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        own.set_defaults(run=run)
        own.add_argument("input", help="folder to read")
        own.add_argument("output", help="new folder to write")
        return own.add_argument

    for run, model in (
        (filter_quality, quality_rules),
        (score_quality, quality_classifier),
    ):
        option = command(run)
        option(
            "--labels",
            required=True,
            help="Parquet table of doc_id and quality, 0 or 1",
        )
        option(
            "--max-examples",
            type=int,
            default=model.MAX_EXAMPLES,
            help="labels to learn from",
        )

    option = command(drop_near_duplicates)
    option(
        "--shingle-words",
        type=int,
        default=simhash.SHINGLE_WORDS,
        help="words in a shingle",
    )
    option(
        "--max-distance",
        type=int,
        default=simhash.MAX_DISTANCE,
        help="bits that may differ",
    )

    option = command(remove_repeats)
    option(
        "--window",
        type=int,
        default=substrings.WINDOW_WORDS,
        help="shortest passage in words",
    )

    option = command(decontaminate)
    criteria = decontamination.LeakCriteria()
    option(
        "--benchmark",
        required=True,
        help="table of item_id and text, or question and answer",
    )
    option(
        "--min-terms",
        type=int,
        default=criteria.min_terms,
        help="shortest leak in terms",
    )

    option = command(mask_secrets)
    option(
        "--max-gap",
        type=int,
        default=credentials.MAX_GAP,
        help="characters between parts",
    )

    option = command(sanitise)
    policy = personal_data.Policy()
    option(
        "--max-disclosure",
        type=float,
        default=policy.max_disclosure,
        help="from 0 to 1",
    )
    option(
        "--protect", nargs="+", default=(), metavar="TERM", help="further terms to mask"
    )
    option(
        "--everywhere",
        action=BooleanOptionalAction,
        default=policy.everywhere,
        help="also edit documents without personal data",
    )

    option = command(pack)
    option("--tokenizer", required=True, help="JSON file of the tokenizers library")
    option("--end-id", type=int, required=True, help="id that ends a document")
    option("--pad-id", type=int, default=0, help="id that fills the last sequence")
    option(
        "--length",
        type=int,
        default=packing.SEQUENCE_LENGTH,
        help="tokens in a sequence",
    )

    option = command(shard)
    option(
        "--by",
        nargs="+",
        required=True,
        metavar="COLUMN",
        help="columns that filters use",
    )
    option("--shards", type=int, required=True, help="number of shards")
    option(
        "--balance",
        choices=("bytes", "rows"),
        default="bytes",
        help="what shards share evenly",
    )

    command(archive)
    command(restore)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in `argv`, by default that of this process."""
    args = _build_parser().parse_args(argv)
    args.run(spark or build_session(), args)
