"""Fixed-length training sequences by bin completion.

Documents become token pieces of at most one sequence's length.  Pieces are
dealt at random into groups of some thousands, and each group is packed by
one task: around the largest piece left, a branch-and-bound search looks for
the filling that leaves the least room.  The best-fit filling is the first
incumbent, and branches are cut whose sizes can't add up to less waste.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from . import common

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
VOCABULARY = "word_bpe_49k.json"
# Pieces packed by one task; a group wastes at most one partly filled sequence.
GROUP_PIECES = 8_192
# Branches looked at for one sequence; after these, the best filling found so far is taken.
SEARCH_STEPS = 2_000
# Characters split at a time, new words tokenized at a time, and words whose tokens a worker remembers.
BATCH_CHARS, BATCH_WORDS, KNOWN_WORDS = 2_000_000, 5_000, 400_000


class WordTokens:
    """Token ids of texts, tokenizing each distinct word once.

    The tokenizer lower-cases texts and never joins what white space
    separates, nor a letter or digit and the punctuation after it.  So a
    text's ids are those of its words and closing punctuation in order.
    """

    def __init__(self, path: str):
        self.tokenizer, self.known, self.older = Tokenizer.from_file(path), {}, {}

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        low = pc.replace_substring_regex(pc.ascii_lower(texts), r"([\p{L}\p{N}])([.,;:!?]+)(\s)", r"\1 \2\3")
        words = pc.ascii_split_whitespace(pc.cast(low, pa.large_string()))
        flat = words.flatten().dictionary_encode()
        distinct = flat.dictionary.to_pylist()
        if len(self.known) > KNOWN_WORDS // 2:
            # Words seen again move back to the newer half, so only the rarer ones are forgotten.
            self.older, self.known = self.known, {}
        self.known.update((w, self.older[w]) for w in distinct if w in self.older)
        new = [w for w in distinct if w not in self.known]
        for start in range(0, len(new), BATCH_WORDS):
            part = new[start:start + BATCH_WORDS]
            for w, e in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[w] = array("I", e.ids).tobytes()
        if not distinct:
            return [np.empty(0, "<u4") for _ in range(len(texts))]
        each = [self.known[w] for w in distinct]
        lengths = np.array([len(e) // 4 for e in each])
        starts, pool = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(each), dtype="<u4")
        codes = flat.indices.to_numpy()
        sizes = lengths[codes]
        ends = np.cumsum(sizes)
        tokens = pool[np.arange(ends[-1]) - np.repeat(ends - sizes - starts[codes], sizes)]
        counts = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        cuts = np.concatenate([[0], ends])[np.cumsum([0, *counts])]
        return [tokens[a:b] for a, b in zip(cuts, cuts[1:])]


@cache
def _word_tokens(path: str) -> WordTokens:
    """One for each Python worker, so that its later tasks know the words of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"   # a task has one core; more threads only wait for each other
    return WordTokens(path)


def token_pieces(docs: DataFrame, vocabulary: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``limit`` tokens of each row of ``docs`` (doc_id, text), with a checksum of their ids."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = _word_tokens(vocabulary)
        for batch in batches:
            texts = batch["text"].fillna("")
            part = (texts.str.len().cumsum() // BATCH_CHARS).to_numpy()
            for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(part)) + 1):
                out = []
                for doc_id, ids in zip(batch["doc_id"].iloc[rows], tokens.ids(pa.array(texts.iloc[rows], pa.string()))):
                    ids = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), limit)):
                        held = ids[start:start + limit]
                        out.append((doc_id, piece, start, len(held), zlib.crc32(held.tobytes())))
                yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def reachable_sums(sizes: list[int], counts: dict[int, int], room: int) -> list[int]:
    """For each of the ascending ``sizes``, the sums up to ``room`` of it and smaller ones, as the set bits of a number."""
    sums, found, within = 1, [], (2 << room) - 1
    for size in sizes:
        for _ in range(min(counts[size], room // size)):
            sums |= sums << size & within
        found.append(sums)
    return found


def best_filling(sizes: list[int], counts: dict[int, int], room: int, sums: dict[int, int], steps: int = SEARCH_STEPS) -> list[int]:
    """Sizes to put into ``room`` so that the least of it is left.

    ``sizes`` holds the available sizes in ascending order and ``counts`` how
    many there are of each.  Sizes are tried from large to small, so the
    first filling found is best fit.  A branch is cut if the sums that its
    sizes can reach (``sums`` by size; too many are harmless) leave no less
    room than the incumbent.  That also cuts fillings that another one
    dominates, as the larger size in place of several was tried before.
    """
    best, best_left = [], room
    # Room left, index of the largest size allowed, filling so far.
    stack = [(room, len(sizes) - 1, ())]
    while stack and steps:
        left, i, filling = stack.pop()
        if left < best_left:
            best, best_left = list(filling), left
            if not left:
                break
        i = min(i, bisect_right(sizes, left) - 1)
        if i < 0 or left + 1 - (sums[sizes[i]] & (2 << left) - 1).bit_length() >= best_left:
            continue
        steps -= 1
        size = sizes[i]
        stack.append((left, i - 1, filling))
        if filling.count(size) < counts[size]:
            stack.append((left - size, i, (*filling, size)))
    return best


def pack(lengths: list[int], limit: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Indices of ``lengths`` by sequence; each sequence's lengths add up to ``limit`` at most."""
    waiting: dict[int, list[int]] = {}
    for i, n in enumerate(lengths):
        waiting.setdefault(n, []).append(i)
    sizes, counts = sorted(waiting), {n: len(w) for n, w in waiting.items()}
    sequences, sums, fresh = [], {}, 0

    def take(size: int) -> int:
        counts[size] -= 1
        if not counts[size]:
            sizes.remove(size)
        return waiting[size].pop()

    while sizes:
        # Sums of sizes that have run out only weaken the bound, so it's enough to renew them now and then.
        if len(sizes) <= 0.8 * fresh or not fresh:
            sums, fresh = dict(zip(sizes, reachable_sums(sizes, counts, limit))), len(sizes)
        largest = sizes[-1]
        first = take(largest)
        sequences.append([first, *map(take, best_filling(sizes, counts, limit - largest, sums))])
    return sequences


def pack_pieces(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to token pieces."""
    pieces = common.stored(pieces, "token-pieces")
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        sequence, offset = np.zeros(len(group), "int64"), np.zeros(len(group), "int64")
        lengths = group["length"].tolist()
        for number, members in enumerate(pack(lengths, limit)):
            held = [lengths[i] for i in members]
            sequence[members], offset[members] = number, np.cumsum(held) - held
        first = int(group["_group"].iloc[0]) << 32 if len(group) else 0
        return group.drop(columns="_group").assign(sequence_id=sequence + first, offset=offset)

    dealt = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.monotonically_increasing_id()), F.lit(groups))
    return (pieces.withColumn("_group", dealt).groupBy("_group")
            .applyInPandas(fill, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"))


def pack_documents(docs: DataFrame, vocabulary: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack them into sequences of at most ``limit`` tokens.

    Every row gives its tokens and an end mark, so null and empty texts give
    one token.  Only longer rows are cut.  Repeated rows are packed as often
    as they occur.  An empty table gives no sequences.
    """
    return pack_pieces(token_pieces(docs, vocabulary, limit), limit)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored documents as sequences; the vocabulary is found in the folder that TOKENIZER_DIR names."""
    return pack_documents(common.documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
