"""Storage of a tokenized corpus as compressed wavelet-matrix shards, used both as training data and as a token index.

A shard file consists of the magic bytes followed by zstd frames, each prefixed with its size as a little-endian
64-bit integer. The frames hold the document ids, the document lengths, and the bit planes, most significant first.
The Parquet table ``manifest`` in the same folder is written last and records each shard's position in the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    inline,
    spark_partition_id,
    xxhash64,
)

from starmill.llm import files
from starmill.llm.tasks import (
    Batches,
    Columns,
    to_binary_array,
    bounded_slices,
    select_id_and_text,
    iter_key_runs,
    map_batches,
    iter_document_slices,
)
from starmill.llm.tokens import TOKEN_ID_DTYPE, load_encoder
from starmill.llm.wavelet import BitPlane, WaveletMatrix
from starmill.operators.joins import balanced_join
from starmill.session import shuffle_partitions
from starmill.storage import filesystem

MAGIC = b"STARWM01"
SHARD_TOKENS = 1 << 23
_TOKENS_PER_BATCH = 1 << 20
_POSITIONS_PER_BATCH = 1 << 16


@dataclass
class Shard:
    """Consecutive documents and their tokens."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    tokens: WaveletMatrix

    @cached_property
    def bounds(self) -> np.ndarray:
        """Token offsets of the document boundaries within the shard."""
        return np.concatenate([[0], self.lengths.cumsum()])

    def locate(self, positions: np.ndarray) -> Columns:
        """Map each position to its ``doc_id`` and its ``offset`` within that document."""
        doc_indices = np.searchsorted(self.bounds, positions, "right") - 1
        return {
            "doc_id": self.doc_ids[doc_indices],
            "offset": positions - self.bounds[doc_indices],
        }

    def save(self, path: str) -> None:
        """Write the shard as one file."""
        index = [
            values.astype("<i8").tobytes() for values in (self.doc_ids, self.lengths)
        ]
        compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
        with files.create(path) as stream:
            stream.write(MAGIC)
            for frame in map(
                compress, [*index, *(plane.packed for plane in self.tokens.planes)]
            ):
                stream.write(len(frame).to_bytes(8, "little") + frame)

    @classmethod
    def load(cls, path: str) -> Shard:
        """Read a shard file, verifying its checksums."""
        sections = []
        with files.open_stream(path) as stream:
            if stream.read(len(MAGIC)) != MAGIC:
                raise ValueError(f"{path} is not a token shard")
            while size_prefix := stream.read(8):
                sections.append(
                    zstandard.decompress(
                        stream.read(int.from_bytes(size_prefix, "little"))
                    )
                )
        doc_ids, lengths = (np.frombuffer(section, "<i8") for section in sections[:2])
        return cls(
            doc_ids,
            lengths,
            WaveletMatrix(
                [BitPlane(plane, int(lengths.sum())) for plane in sections[2:]]
            ),
        )


def _build_shards(
    batches: Batches, tokenizer: str, end_id: int, shard_tokens: int
) -> Iterator[Shard]:
    def finalize_shard() -> Shard:
        lengths = np.array([len(ids) for ids in doc_tokens])
        return Shard(
            np.array(doc_ids), lengths, WaveletMatrix.of(np.concatenate(doc_tokens))
        )

    doc_ids, doc_tokens, n_tokens = [], [], 0
    for batch_doc_ids, texts in iter_document_slices(batches):
        tokens, bounds = load_encoder(tokenizer).encode(texts, end_id)
        for doc_id, ids in zip(
            batch_doc_ids.to_pylist(), np.split(tokens, bounds[1:-1]), strict=True
        ):
            if n_tokens and n_tokens + len(ids) > shard_tokens:
                yield finalize_shard()
                doc_ids, doc_tokens, n_tokens = [], [], 0
            doc_ids.append(doc_id)
            doc_tokens.append(ids)
            n_tokens += len(ids)
    if n_tokens:
        yield finalize_shard()


def _range_partition_by_id(docs: DataFrame) -> DataFrame:
    """Range-partition and sort documents by id, salting with the source partition id to spread out identical rows."""
    keyed = select_id_and_text(docs).withColumns(
        {"hash": xxhash64("text"), "task": spark_partition_id()}
    )
    partitioned = keyed.repartitionByRange("doc_id", "hash", "task")
    return partitioned.sortWithinPartitions("doc_id", "hash").select("doc_id", "text")


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Encode every document, append ``end_id``, and write the tokens to a new ``folder`` in ascending ``doc_id`` order.

    A shard holds at most ``shard_tokens`` tokens, or a single oversized document. A null or empty text encodes to
    just ``end_id``. Rows that share a ``doc_id`` are all written, ordered by the signed XXH64 hash of their text; rows
    with a null id are dropped. Empty input produces no shards.
    """
    folder = files.resolve_new_folder(docs.sparkSession, folder)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        shards = []
        for shard_index, shard in enumerate(
            _build_shards(batches, tokenizer, end_id, shard_tokens)
        ):
            name = files.task_file_name(shard_index, ".wm")
            shard.save(f"{folder}/{name}")
            start = shards[-1]["start"] + shards[-1]["n_tokens"] if shards else 0
            shards.append(
                {
                    "file": name,
                    "start": start,
                    "n_tokens": len(shard.tokens),
                    "n_docs": len(shard.doc_ids),
                }
            )
        total = sum(shard["n_tokens"] for shard in shards)
        yield {
            "task": [TaskContext.get().partitionId()],
            "total": [total],
            "shards": [shards],
        }

    shard_type = "struct<file: string, start: long, n_tokens: long, n_docs: long>"
    task_results = map_batches(
        _range_partition_by_id(docs),
        write_partition,
        f"task int, total long, shards array<{shard_type}>",
    )
    # The unpartitioned window is safe here: there is only one row per write task.
    task_offset = F.sum("total").over(Window.orderBy("task")) - col("total")
    manifest = task_results.withColumn("before", task_offset).select(
        "before", inline("shards")
    )
    manifest.withColumn("start", col("start") + col("before")).drop(
        "before"
    ).write.parquet(f"{folder}/manifest")
    return TokenShards(docs.sparkSession, folder)


class TokenShards:
    """Reader for a folder of shards. Positions are zero-based token offsets into the whole corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = filesystem.qualify_path(spark, folder)

    def manifest(self) -> DataFrame:
        """Read each shard's ``file``, ``start`` (the position of its first token), ``n_tokens`` and ``n_docs``."""
        schema = "file string, start long, n_tokens long, n_docs long"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/manifest")

    def _map_shards(
        self, func: Callable[[Shard, int], Iterable[Columns]], output_schema: str
    ) -> DataFrame:
        folder = self.folder

        def run(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                for row in batch.to_pylist():
                    yield from func(Shard.load(f"{folder}/{row['file']}"), row["start"])

        return map_batches(
            self.manifest().repartition(shuffle_partitions(self.spark)),
            run,
            output_schema,
        )

    def documents(self) -> DataFrame:
        """Read back each document's ``doc_id``, ``start`` position, ``n_tokens`` and token ``ids``."""

        def read_documents(shard: Shard, start: int) -> Iterator[Columns]:
            ids = shard.tokens.decode()
            for chunk in bounded_slices(shard.lengths, _TOKENS_PER_BATCH):
                bounds = shard.bounds[chunk.start : chunk.stop + 1]
                yield {
                    "doc_id": shard.doc_ids[chunk],
                    "start": start + bounds[:-1],
                    "n_tokens": shard.lengths[chunk],
                    "ids": to_binary_array(
                        ids[bounds[0] : bounds[-1]].astype(TOKEN_ID_DTYPE),
                        bounds - bounds[0],
                    ),
                }

        return self._map_shards(
            read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token`` in the corpus, using only wavelet-matrix rank queries."""
        tokens = sorted(set(tokens))

        def count_in_shard(shard: Shard, _: int) -> Iterator[Columns]:
            yield {
                "token": tokens,
                "found": [
                    shard.tokens.rank(token, len(shard.tokens)) for token in tokens
                ],
            }

        counts = self._map_shards(count_in_shard, "token long, found long")
        return counts.groupBy("token").agg(F.sum("found").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Find each ``position`` of ``token`` with its ``doc_id`` and ``offset``, using wavelet-matrix select."""

        def find_in_shard(shard: Shard, start: int) -> Iterator[Columns]:
            count = shard.tokens.rank(token, len(shard.tokens))
            for first in range(0, count, _POSITIONS_PER_BATCH):
                positions = shard.tokens.select(
                    token, np.arange(first, min(count, first + _POSITIONS_PER_BATCH))
                )
                yield {"position": start + positions, **shard.locate(positions)}

        return self._map_shards(
            find_in_shard, "position long, doc_id long, offset long"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up ``token``, ``doc_id`` and ``offset`` for each ``position``, dropping null and out-of-range ones."""
        folder = self.folder

        def read_tokens(batches: Batches) -> Iterator[Columns]:
            load_shard = lru_cache(maxsize=1)(Shard.load)
            for start, rows in iter_key_runs(batches, "start"):
                shard = load_shard(f"{folder}/{rows['file'][0]}")
                offsets = rows["position"].to_numpy() - start
                yield {
                    "position": rows["position"],
                    "token": shard.tokens.access(offsets),
                    **shard.locate(offsets),
                }

        range_bins = expr(
            f"sequence(start div {SHARD_TOKENS}, (start + n_tokens - 1) div {SHARD_TOKENS})"
        )
        shards = self.manifest().withColumn("stretch", explode(range_bins))
        queries = positions.selectExpr(
            "cast(position AS long) AS position",
            f"position div {SHARD_TOKENS} AS stretch",
        )
        matched = balanced_join(queries, shards, "stretch").filter(
            "position BETWEEN start AND start + n_tokens - 1"
        )
        by_shard = (
            matched.select("file", "start", "position")
            .hint("rebalance", "start")
            .sortWithinPartitions("start")
        )
        return map_batches(
            by_shard, read_tokens, "position long, token long, doc_id long, offset long"
        )
