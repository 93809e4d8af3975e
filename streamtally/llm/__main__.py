"""CLI with one subcommand per operator. Each reads a Parquet table and writes a new output."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from streamtally.llm.chats import format_conversations, link_replies
from streamtally.llm.exact_dedup import drop_exact_duplicates
from streamtally.llm.fingerprints import ScaledSketch, fingerprint_documents
from streamtally.llm.near_dedup import drop_near_duplicates
from streamtally.llm.packing import Packing, pack_documents, build_padded_sequences
from streamtally.llm.sentence_pieces import decode_pieces, encode_pieces
from streamtally.llm.similarity import Similarity
from streamtally.llm.substring_dedup import Seeding, remove_duplicate_substrings
from streamtally.llm.token_counts import apply_edits, count_tokens
from streamtally.llm.token_files import write_token_files
from streamtally.llm.toxicity import score_toxicity, train_toxicity
from streamtally.session import build_session
from streamtally.workspace import working_scope

# Type and help text for each option. DataFrame options are passed as Parquet paths.
OPTIONS = {
    "output": (str, "where to write"),
    "labels": (DataFrame, "table of doc_id and toxic"),
    "edits": (DataFrame, "table of doc_id, edit_no, position, deleted and inserted"),
    "tokenizer": (str, "tokenizer or model file; by default one in $TOKENIZER_DIR"),
    "words": (int, "words in a shingle, or in the shortest repeat"),
    "percent": (int, "share of shingles that makes texts similar"),
    "scale": (int, "keep one hash in this many"),
    "length": (int, "tokens in a sequence"),
}


def toxicity(docs: DataFrame, output: str, labels: DataFrame) -> None:
    """Train a toxicity model on the labelled documents and score every document."""
    score_toxicity(docs, train_toxicity(docs, labels)).write.parquet(output)


def exact_dedup(docs: DataFrame, output: str) -> None:
    """Deduplicate documents with identical text."""
    drop_exact_duplicates(docs).write.parquet(output)


def near_dedup(
    docs: DataFrame,
    output: str,
    words: int = Similarity.shingle_words,
    percent: int = Similarity.percent,
) -> None:
    """Keep one document from each cluster of near-duplicates."""
    drop_near_duplicates(docs, Similarity(words, percent)).write.parquet(output)


def substring_dedup(
    docs: DataFrame, output: str, words: int = Seeding.min_words
) -> None:
    """Remove duplicate substrings from the documents."""
    remove_duplicate_substrings(
        docs, Seeding(words, anchor_words=words // 3 + 1)
    ).write.parquet(output)


def fingerprint(
    docs: DataFrame,
    output: str,
    words: int = ScaledSketch.shingle_words,
    scale: int = ScaledSketch.scale,
) -> None:
    """Write a mergeable sketch of each document."""
    fingerprint_documents(docs, ScaledSketch(words, scale)).write.parquet(output)


def pack(
    docs: DataFrame,
    output: str,
    length: int = Packing.length,
    tokenizer: str | None = None,
) -> None:
    """Write padded training sequences."""
    build_padded_sequences(
        pack_documents(docs, Packing(length), tokenizer), length
    ).write.parquet(output)


def token_files(docs: DataFrame, output: str, tokenizer: str | None = None) -> None:
    """Write the documents' token ids to compressed binary files."""
    write_token_files(docs, output, tokenizer)


def count(docs: DataFrame, output: str, tokenizer: str | None = None) -> None:
    """Write per-document token counts to a table that supports incremental updates."""
    count_tokens(docs, tokenizer).write.parquet(output)


def edit(
    counted: DataFrame, output: str, edits: DataFrame, tokenizer: str | None = None
) -> None:
    """Apply text edits to the output of the count command and update the token counts."""
    apply_edits(counted, edits, tokenizer).write.parquet(output)


def encode(docs: DataFrame, output: str, tokenizer: str | None = None) -> None:
    """Encode text as SentencePiece ids."""
    encode_pieces(docs, tokenizer).write.parquet(output)


def decode(encoded: DataFrame, output: str, tokenizer: str | None = None) -> None:
    """Decode SentencePiece ids to text."""
    decode_pieces(encoded, tokenizer).write.parquet(output)


def chats(messages: DataFrame, output: str) -> None:
    """Link messages by quoted text and write conversation transcripts in reply order."""
    format_conversations(link_replies(messages)).write.parquet(output)


FILTERS = [toxicity, exact_dedup, near_dedup, substring_dedup]
TRANSFORMS = [fingerprint, pack, token_files, count, edit, encode, decode, chats]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "streamtally.llm", description="Prepare text for training."
    )
    commands = parser.add_subparsers(title="commands", metavar="COMMAND", required=True)
    for job in (*FILTERS, *TRANSFORMS):
        name = job.__name__.replace("_", "-")
        subparser = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        subparser.set_defaults(job=job)
        subparser.add_argument("--input", required=True, help="Parquet table to read")
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            arg_type, help_text = OPTIONS[parameter.name]
            subparser.add_argument(
                f"--{parameter.name}",
                type=int if arg_type is int else str,
                required=parameter.default is parameter.empty,
                default=parameter.default,
                help=(
                    f"{help_text} (default: %(default)s)"
                    if arg_type is int
                    else help_text
                ),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    spark = build_session("streamtally-llm")
    job = options.pop("job")
    input_df = spark.read.parquet(options.pop("input"))
    tables = {
        k: spark.read.parquet(v)
        for k, v in options.items()
        if OPTIONS[k][0] is DataFrame
    }
    with working_scope(spark):
        job(input_df, **options | tables)


if __name__ == "__main__":
    main()
