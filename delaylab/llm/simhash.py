"""Near-duplicate detection with SimHash fingerprints and a grid over their bit counts.

Each fingerprint is split into segments, whose popcounts are its grid coordinates. Flipping a bit
changes one coordinate by one, so the Manhattan distance between two points is a lower bound on
their Hamming distance. A range join on the grid therefore has no false negatives, and checking
the Hamming distance of each candidate pair makes the result exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from delaylab.llm.components import connected_components
from delaylab.llm.tasks import Columns, with_text_columns
from delaylab.llm.words import encode_utf8
from delaylab.operators.joins import with_lookup
from delaylab.sources.scratch import materialize

BITS = 64


@dataclass(frozen=True)
class SimHash:
    """Finds near duplicates: texts whose fingerprints differ in at most ``max_distance`` bits.

    ``segments`` affects only the cost, not the result. With 32 segments and a distance of 2, a
    point covers about 49 cells, and two unrelated points collide with probability below 1e-10.
    Fewer segments cover fewer cells, which suits larger distances, but yield more candidate pairs.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segments: int = 32
    seed: int = 42

    def __post_init__(self) -> None:
        if self.segments not in (2, 4, 8, 16, 32):
            raise ValueError("segments must be 2, 4, 8, 16 or 32")
        if self.shingle_words < 1 or self.max_distance < 0:
            raise ValueError(
                "shingle_words must be positive and max_distance not negative"
            )

    def with_fingerprint(self, docs: DataFrame) -> DataFrame:
        """Add ``fingerprint``: the bits that are set in more than half of the shingle hashes.

        Text is split on ASCII whitespace, with A to Z lower-cased. A text with too few words is
        a single shingle, and null or blank text has the fingerprint 0.
        """

        def compute_fingerprints(texts: pa.Array) -> Columns:
            return {
                "fingerprint": [self._fingerprint(text) for text in encode_utf8(texts)]
            }

        return with_text_columns(docs, compute_fingerprints, "fingerprint BIGINT")

    def links(self, points: DataFrame) -> DataFrame:
        """Return ``node`` pairs ``a < b`` whose distinct fingerprints are within ``max_distance``.

        Two points are within a distance if and only if their L1 balls, with radii summing to that
        distance, share a cell. Each pair is emitted once per shared cell.
        """
        cells = points.select(
            "node", "fingerprint", self._cell(F.col("fingerprint")).alias("cell")
        )
        radius = self.max_distance // 2
        left = self._balls(cells, radius).toDF("a", "a_bits", "cell")
        right = self._balls(cells, self.max_distance - radius).toDF(
            "b", "b_bits", "cell"
        )
        hamming_distance = F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits")))
        # Force a sort-merge join: Spark underestimates the exploded rows and might broadcast them.
        return (
            left.join(right.hint("merge"), "cell")
            .filter((F.col("a") < F.col("b")) & (hamming_distance <= self.max_distance))
            .select("a", "b")
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest connected id.

        Fingerprints are deduplicated before the join, so exact duplicates add no candidate pairs.
        Null and blank texts form one group. Duplicate rows give duplicate results, rows with a null
        id create no edges, and other columns are ignored. Long texts are not truncated, a bit set
        in exactly half of the hashes is 0, and empty input gives empty output.
        """
        hashed = materialize(
            self.with_fingerprint(docs.select("doc_id", "text")).drop("text")
        )
        points = materialize(
            hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        # Points are tiny but explode into dozens of rows, so file sizes would give too few tasks.
        partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        components = connected_components(
            self.links(points.repartition(partitions, "fingerprint"))
        )
        component_lookup = materialize(
            points.join(components, "node", "left").select(
                "fingerprint", F.coalesce("component", "node").alias("component_id")
            )
        )
        join_keys = {"fingerprint": F.col("fingerprint")}
        return with_lookup(
            hashed, component_lookup, join_keys, "class", F.col("doc_id")
        ).select("doc_id", "fingerprint", "class.component_id")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each group, with all its columns.

        If several rows in the group share that id, the one whose text sorts first is kept. Rows
        with a null id cannot represent a group and are dropped. Texts are shuffled only if their id
        is duplicated, or if the ids to remove exceed Spark's broadcast threshold.
        """
        canonical_hash = F.when(
            F.col("doc_id") == F.col("component_id"), F.col("fingerprint")
        )
        duplicate_ids = materialize(
            self.groups(docs)
            .groupBy("doc_id")
            .agg(F.min(canonical_hash).alias("leading"), F.count("*").alias("n_rows"))
            .filter(F.col("leading").isNull() | (F.col("n_rows") > 1))
        )
        rows = docs.select("doc_id", F.struct("*").alias("row")).dropna(subset="doc_id")
        tied_rows = rows.join(
            materialize(duplicate_ids.dropna(subset="leading")), "doc_id"
        )
        canonical_rows = (
            self.with_fingerprint(
                tied_rows.withColumn("text", F.coalesce("row.text", F.lit("")))
            )
            .filter(F.col("fingerprint") == F.col("leading"))
            .groupBy("doc_id")
            .agg(F.min_by("row", "text").alias("row"))
        )
        return (
            rows.join(duplicate_ids, "doc_id", "left_anti")
            .union(canonical_rows)
            .select("row.*")
        )

    def _fingerprint(self, text: bytes) -> int:
        words = text.lower().split()
        shifted = (
            words[start:] for start in range(min(self.shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(self.seed)), "<u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(0, dtype=np.uint32)
        )
        return int.from_bytes(
            np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
        )

    def _cell(self, bits: Column) -> Column:
        """Pack the grid coordinates into one long by replacing each segment with its popcount."""
        width = BITS // self.segments
        cell = F.lit(0).cast("long")
        for shift in range(0, BITS, width):
            count = F.bit_count(
                F.shiftrightunsigned(bits, shift).bitwiseAND((1 << width) - 1)
            )
            cell = cell.bitwiseOR(F.shiftleft(count.cast("long"), shift))
        return cell

    def _balls(self, points: DataFrame, radius: int) -> DataFrame:
        """Replicate each point to every cell within Manhattan distance ``radius`` of its own."""
        width = BITS // self.segments
        # Move 0 is a no-op; moves 2i + 1 and 2i + 2 decrement and increment coordinate i.
        move, cell = F.col("move"), F.col("cell")
        shift = ((move - 1) / 2).cast("int") * width
        coord = F.call_function("shiftrightunsigned", cell, shift).bitwiseAND(
            (1 << width) - 1
        )
        new_coord = coord + F.when(move == 0, 0).when(move % 2 == 1, -1).otherwise(1)
        new_cell = cell.bitwiseXOR(
            F.call_function("shiftleft", coord.bitwiseXOR(new_coord), shift)
        )
        expanded = points.withColumn("move", F.lit(0))
        for _ in range(radius):
            expanded = (
                expanded.withColumn(
                    "move", F.explode(F.sequence(move, F.lit(2 * self.segments)))
                )
                .filter(new_coord.between(0, width))
                .withColumn("cell", new_cell)
            )
        return expanded.drop("move")
