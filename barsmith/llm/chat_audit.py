"""Compute digests from formatted conversations to verify that formatting is lossless."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from barsmith.llm import chatml
from barsmith.llm.chat import block_of_turn, format_conversations
from barsmith.llm.frames import MAX_DOC_ID, map_rows
from barsmith.operators.skew import materialize_join_side, lookup_join

_DIGESTS_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, rewrites_history boolean"
)


def audit_formatting(turns: DataFrame) -> DataFrame:
    """Format conversations as ChatML and hash each one's turns and loss spans from the output.

    ``turns_sha256`` covers role, newline, text, newline for every parsed turn. ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text in the loss mask. Nulls and duplicates are handled as in
    ``format_conversations``. SHA-256 is sequential, so each multi-block conversation is streamed
    through a single task; all others are hashed without an extra shuffle.
    """
    key = coalesce(col("conv_id").cast("long"), lit(MAX_DOC_ID)).alias("key")
    keyed_df = turns.select(key, "conv_id", "turn", "role", "text")
    is_long = (F.min(block_of_turn()) < F.max(block_of_turn())).alias("is_long")
    long_keys = materialize_join_side(
        keyed_df.groupBy("key").agg(is_long).where("is_long").select("key")
    )
    single_block_df = format_conversations(
        lookup_join(keyed_df, long_keys, ["key"], "left_anti")
    )
    digests_df = map_rows(single_block_df, _compute_digests, _DIGESTS_SCHEMA)
    if not long_keys.n_rows:
        return digests_df
    multi_block_df = format_conversations(
        lookup_join(keyed_df, long_keys, ["key"], "left_semi")
    )
    sorted_df = multi_block_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block", "part"
    )
    return digests_df.union(map_rows(sorted_df, _compute_digests, _DIGESTS_SCHEMA))


def _compute_digests(samples: Iterator[dict]) -> Iterator[tuple]:
    for conv_id, conv_samples in groupby(samples, itemgetter("conv_id")):
        turns_hash, loss_hash = sha256(), sha256()
        n_turns = loss_chars = formatted_chars = 0
        rewrites_history = False
        for sample in conv_samples:
            output = sample["text"]
            for role, text in chatml.parse(output):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in sample["loss_spans"]:
                text = chatml.unescape(output[span["start"] : span["stop"]])
                loss_hash.update(text.encode())
                loss_chars += len(text)
            formatted_chars += len(output)
            rewrites_history |= sample["rewrites_history"]
        loss_fields = (loss_chars, loss_hash.hexdigest())
        yield conv_id, n_turns, turns_hash.hexdigest(), *loss_fields, formatted_chars, rewrites_history
