"""Data-parallel training of the recurrent network on a full corpus, using model averaging."""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, pmod, sqrt

from rankcast.llm.batches import iter_chunks, flatten_list_column
from rankcast.llm.frames import lottery
from rankcast.llm.gru import Weights, train
from rankcast.llm.words import to_list_array
from rankcast.session import materialize

_MAX_TOKENS_PER_REPLICA = 10_000_000

# Average weights as integer multiples of 1 / _FIXED_POINT_SCALE so sums are order-independent.
_FIXED_POINT_SCALE = 1 << 20
_WEIGHTS_PER_BLOCK = 1024
_BLOCK_SCHEMA = "block bigint, amounts array<bigint>"


def choose_num_rounds(num_tokens: int) -> int:
    """Return 3 rounds for up to 100 million tokens, then scale with the cube root of the count."""
    return max(math.ceil(3 * math.cbrt(num_tokens / 100_000_000)), 3)


def choose_num_replicas(num_tokens: float) -> int:
    """Choose a replica count that balances sample efficiency against run time.

    Fewer replicas learn more from the same tokens, but each one takes longer to train.
    """
    return max(
        math.ceil(
            max(math.cbrt(num_tokens / 40_000), num_tokens / _MAX_TOKENS_PER_REPLICA)
        ),
        1,
    )


def train_data_parallel(
    texts_df: DataFrame,
    num_tokens: int,
    weights: Weights,
    bptt_steps: int,
    learning_rate: float,
    num_rounds: int | None = None,
) -> Weights:
    """Train for one epoch on ``texts_df``, which has packed ``symbols`` and a ``draw`` hash.

    Each round uses a larger slice of the data and a lower learning rate. Within a round, each
    replica trains on its own partition, with backpropagation truncated to ``bptt_steps`` steps.
    Round and replica counts are derived from ``num_tokens``. A text's ``draw`` determines its
    round, replica and position in the training order.
    """
    num_rounds = num_rounds or choose_num_rounds(num_tokens)
    assigned_df = texts_df.withColumn(
        "round", floor(sqrt(lottery("draw")) * num_rounds) % num_rounds
    )
    assigned_df = materialize(assigned_df, partition_by="round")
    for round_idx in range(num_rounds):
        num_replicas = choose_num_replicas(
            num_tokens * (2 * round_idx + 1) / num_rounds**2
        )
        partitioned_df = (
            assigned_df.filter(col("round") == round_idx)
            .repartitionById(num_replicas, pmod("draw", lit(num_replicas)).cast("int"))
            .sortWithinPartitions("draw")
        )
        weights = _train_and_average_replicas(
            partitioned_df,
            weights,
            bptt_steps,
            learning_rate / (1 + 3 * round_idx / num_rounds),
        )
    return weights


def _train_and_average_replicas(
    partitioned_df: DataFrame, weights: Weights, bptt_steps: int, learning_rate: float
) -> Weights:
    """Train one replica per partition and return their average, weighted by step count."""
    symbol_dtype = np.min_scalar_type(len(weights["embedding"]) - 1)

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        streams = (
            np.frombuffer(b"".join(texts), symbol_dtype)
            for (texts,) in iter_chunks(batches)
        )
        trained_weights, num_steps = train(weights, streams, bptt_steps, learning_rate)
        if num_steps:
            flat_weights = np.concatenate(
                [values.ravel() for values in trained_weights.values()]
            )
            scaled_weights = (
                np.append(
                    np.rint(flat_weights * _FIXED_POINT_SCALE).astype(np.int64), 1
                )
                * num_steps
            )
            block_starts = np.arange(0, len(scaled_weights), _WEIGHTS_PER_BLOCK)
            blocks = to_list_array(
                np.append(block_starts, len(scaled_weights)), scaled_weights
            )
            yield pa.record_batch({"block": block_starts, "amounts": blocks})

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_sums = defaultdict(int)
        for batch in batches:
            for block, scaled_weights in zip(
                batch["block"].to_pylist(), batch["amounts"]
            ):
                block_sums[block] += scaled_weights.values.to_numpy()
        if block_sums:
            yield pa.record_batch(
                {"block": list(block_sums), "amounts": list(block_sums.values())}
            )

    replica_blocks_df = partitioned_df.select("symbols").mapInArrow(
        train_replica, _BLOCK_SCHEMA
    )
    block_sums = (
        replica_blocks_df.repartition("block")
        .mapInArrow(sum_blocks, _BLOCK_SCHEMA)
        .toArrow()
    )
    if not len(block_sums):
        return weights
    _, totals = flatten_list_column(block_sums.sort_by("block")["amounts"])
    mean_weights = (totals[:-1] / totals[-1] / _FIXED_POINT_SCALE).astype(np.float32)
    tensors = np.split(
        mean_weights, np.cumsum([values.size for values in weights.values()])
    )
    return {
        name: tensor.reshape(weights[name].shape)
        for name, tensor in zip(weights, tensors)
    }
