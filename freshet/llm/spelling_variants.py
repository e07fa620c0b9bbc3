"""Group the words of a corpus with more frequent spellings at edit distance 1.

Each word length has a k-d tree over letter counts. Its upper levels are built from a sample and
partition the words into *cells* of bounded size; the task that processes a cell builds the rest.
Each word is stored in one cell and probes the cells of the same and the next shorter length whose
bounding boxes are within range. Sampling only affects partitioning, never recall.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from freshet.functions.numbers import zero_if_null
from freshet.llm.columns import text_or_empty
from freshet.llm.hashing import word_hashes
from freshet.llm.letter_tree import (
    LETTER_DIMENSIONS,
    LetterTree,
    WordIndex,
    letter_counts,
    row_hashes,
)
from freshet.llm.words import (
    matrix_to_binary,
    binary_to_matrix,
    lengths_to_offsets,
    concat_ranges,
)
from freshet.llm.workers import group_sorted_batches, cache_per_worker
from freshet.operators.tasks import repartition_by_keys
from freshet.sources.scratch import Workspace, kept

# ASCII letters, plus Latin-1 characters from U+00C0 onward.
LETTERS = "A-Za-zÀ-ÿ"

CELL_LETTERS = 2**18

# Caps the sample at about 40 MB. Larger vocabularies get larger cells instead.
MAX_CELLS = 2**14

_SAMPLES_PER_CELL = 64
_LETTERS_PER_SEARCH = 2**14

# A word's role in a cell (stored or probing), and how many letters each role may remove and add.
_STORED, _AS_LONG, _LONGER = range(3)
_SEARCH_BOUNDS_BY_ROLE = {_STORED: (0, 0), _AS_LONG: (1, 1), _LONGER: (1, 0)}

_PROBES_SCHEMA = "length long, cell long, role long, anagram long, word string, n long"
_PAIRS_SCHEMA = "word string, near string, near_n long"


class _Cells(NamedTuple):
    """Upper tree levels for one word length. Leaves with many anagrams span several cells."""

    tree: LetterTree
    counts: np.ndarray

    @classmethod
    def of(cls, sample: np.ndarray) -> "_Cells":
        tree = LetterTree.build(sample, _SAMPLES_PER_CELL, tight=False)
        return cls(
            tree, np.where(tree.children == 0, -(-tree.sizes // _SAMPLES_PER_CELL), 0)
        )

    def visits(
        self, vectors: np.ndarray, hashes: np.ndarray, role: int
    ) -> tuple[np.ndarray, ...]:
        """Return parallel arrays of word indices and the cells they are routed to."""
        rows, leaves = self.tree.search(vectors, *_SEARCH_BOUNDS_BY_ROLE[role])
        starts = lengths_to_offsets(self.counts)[leaves]
        counts = self.counts[leaves]
        if role == _STORED:
            return rows, starts + hashes[rows] % counts
        return np.repeat(rows, counts), concat_ranges(starts, counts)


def extract_words(
    docs: DataFrame, min_length: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row per maximal run of `LETTERS`, lowercasing only A to Z.

    Null text yields no words, duplicate rows are not deduplicated, and other columns are ignored.
    """
    pattern = lit(f"[{LETTERS}]{{{max(1, min_length)},}}")
    tokens = explode(regexp_extract_all(text_or_empty(text), pattern, 0))
    token = col("run")
    # `translate` is slow, so use it only where `lower` could also change non-ASCII letters.
    ascii_lower = translate(token, string.ascii_uppercase, string.ascii_lowercase)
    word = when(octet_length(token) == F.length(token), lower(token)).otherwise(
        ascii_lower
    )
    exploded = docs.select(col(doc_id).alias("doc_id"), tokens.alias("run"))
    return exploded.select("doc_id", word.alias("word"))


def group_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    cell_letters: int = CELL_LETTERS,
    word: str = "word",
) -> DataFrame:
    """Return a row per ``word`` with at least `min_length` code points and `min_count` occurrences.

    ``n`` is the word's frequency and ``n_near`` counts the words at Levenshtein distance 1, in code
    points. ``form`` is the most frequent of those, with ties broken by code-point order, if its
    frequency ``form_n`` is at least `dominance` times ``n``; otherwise both are null. Following
    ``form`` links leads to the ``root``, which identifies the group. A word with no form is its
    own root.

    Each input row is one occurrence, including duplicates. Null and empty words are dropped, other
    columns are ignored, and empty input returns no rows. Words are compared without truncation.
    """
    if dominance <= 1:
        raise ValueError("dominance must be above 1, or forms could lead in a circle")
    words = occurrences.select(make_valid_utf8(text_or_empty(word)).alias("word"))
    word_counts = (
        words.filter(F.length("word") >= max(1, min_length)).groupBy("word").count()
    )
    with Workspace(occurrences.sparkSession, "spellings") as workspace:
        vocabulary = workspace.table(
            word_counts.toDF("word", "n").filter(col("n") >= min_count)
        )
        most_frequent = F.min(struct((-col("near_n")).alias("rarity"), "near")).alias(
            "best"
        )
        pairs = find_edit_neighbours(vocabulary, cell_letters)
        neighbour_stats = pairs.groupBy("word").agg(
            count("*").alias("n_near"), most_frequent
        )
        dominant = when(-col("best.rarity") >= dominance * col("n"), col("best"))
        forms = vocabulary.join(neighbour_stats, "word", "left").select(
            "word",
            dominant["near"].alias("form"),
            "n",
            zero_if_null("n_near").alias("n_near"),
            (-dominant["rarity"]).alias("form_n"),
        )
        return _propagate_roots(workspace.table(forms)).select(
            "word", "form", "root", *forms.columns[2:]
        )


def find_edit_neighbours(
    vocabulary: DataFrame, cell_letters: int = CELL_LETTERS
) -> DataFrame:
    """Pair each ``word`` with every word ``near`` at edit distance 1 and its count ``near_n``.

    The vocabulary has one row per non-empty ``word`` with its count ``n``, and is read three times.
    A word has at most two neighbours per position and alphabet letter, so the number of pairs is
    linear in the vocabulary size. Each task holds about `cell_letters` letters in memory and
    streams the probes against them.
    """
    cells_by_length = _build_cells_by_length(vocabulary, cell_letters)
    get_cells_by_length = cache_per_worker(
        vocabulary.sparkSession, lambda: cells_by_length
    )

    def route_to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single_cell = _Cells.of(np.zeros((1, LETTER_DIMENSIONS), np.uint8))
        for batch in batches:
            vectors = letter_counts(batch["word"])
            lengths = pc.utf8_length(batch["word"])
            hashes = word_hashes(batch["word"]).view(np.int64)
            anagram_keys = row_hashes(vectors).view(np.int64)
            for length in lengths.unique().to_pylist():
                indices = np.flatnonzero(lengths.to_numpy() == length)
                for role in _SEARCH_BOUNDS_BY_ROLE:
                    target_length = length - (role == _LONGER)
                    partitioner = get_cells_by_length().get(target_length, single_cell)
                    rows, cells = partitioner.visits(
                        vectors[indices], hashes[indices], role
                    )
                    keys = [
                        np.full(len(rows), target_length),
                        cells,
                        np.full(len(rows), role),
                    ]
                    columns = [
                        *keys,
                        anagram_keys[indices[rows]],
                        *batch.take(indices[rows]).columns,
                    ]
                    names = ["length", "cell", "role", "anagram", "word", "n"]
                    yield pa.record_batch(columns, names)

    probes = repartition_by_keys(
        vocabulary.select("word", "n").mapInArrow(route_to_cells, _PROBES_SCHEMA),
        "length",
        "cell",
    )
    sorted_probes = probes.sortWithinPartitions("length", "cell", "role", "anagram")
    return sorted_probes.mapInArrow(_search_cells, _PAIRS_SCHEMA)


def _build_cells_by_length(
    vocabulary: DataFrame, cell_letters: int
) -> dict[int, _Cells]:
    """Build the cells for each word length from a length-weighted sample of the vocabulary."""

    @arrow_udf("binary")
    def encode_letter_counts(words: pa.Array) -> pa.Array:
        return matrix_to_binary(letter_counts(words))

    length = F.length("word").alias("length")
    total_letters = vocabulary.agg(F.sum(length)).first()[0] or 0
    interval = max(
        1, max(cell_letters, total_letters // MAX_CELLS) // _SAMPLES_PER_CELL
    )
    sampled_words = vocabulary.filter(pmod(xxhash64("word"), lit(interval)) < length)
    sample = sampled_words.select(
        length, encode_letter_counts("word").alias("counts")
    ).toArrow()
    lengths = sample["length"].to_numpy()
    vectors = binary_to_matrix(sample["counts"].combine_chunks(), LETTER_DIMENSIONS)
    return {
        word_length: _Cells.of(vectors[lengths == word_length])
        for word_length in np.unique(lengths).tolist()
    }


def _search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    indexed_cell = None
    for (*cell, role), group in group_sorted_batches(batches, "length", "cell", "role"):
        if role == _STORED:
            stored = pa.concat_batches(list(group))
            indexed_cell = cell
            index = WordIndex(stored["word"])
        elif cell == indexed_cell:
            chunk_size = _LETTERS_PER_SEARCH // cell[0] + 1
            for probes in (
                batch[i : i + chunk_size]
                for batch in group
                for i in range(0, len(batch), chunk_size)
            ):
                probe_indices, match_indices = index.near(probes["word"])
                yield _pairs(probes.take(probe_indices), stored.take(match_indices))
                if role == _LONGER:
                    yield _pairs(stored.take(match_indices), probes.take(probe_indices))


def _pairs(words: pa.RecordBatch, neighbours: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        {"word": words["word"], "near": neighbours["word"], "near_n": neighbours["n"]}
    )


def _propagate_roots(forms: DataFrame) -> DataFrame:
    """Propagate roots from forms to their variants, breadth-first.

    Counts grow geometrically along form links, so few iterations are needed. A root may have any
    number of descendants, but a form joins only its direct neighbours, so there are no hot keys.
    """
    with Workspace(forms.sparkSession, "roots") as workspace:
        frontier = workspace.table(
            forms.filter("form IS NULL").withColumn("root", col("word"))
        )
        while not frontier.isEmpty():
            frontier = workspace.table(
                forms.join(frontier.selectExpr("word AS form", "root"), "form")
            )
        return kept(workspace.union(frontier.schema.toDDL()), "variants")
