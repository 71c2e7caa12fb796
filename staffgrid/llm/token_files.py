"""Token ids of a corpus in compact binary segments, in order of doc_id.

A segment holds the ids of whole documents in blocks of BLOCK values. A block stores its
minimum, the differences to it packed with the number of bits that most of them need, and
the few larger ones in a list of exceptions. An index of block starts lets a reader decode
any block alone. Segments are rows of a Parquet table, so they live on any shared storage.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgrid.llm.common import fresh_folder, read

BLOCK = 4096
PACKED = 0.98  # share of a block's values that its width must hold
SEGMENT = 1 << 18  # ids in a segment, unless a single document has more
END = 1
MEMORY = 64 << 20  # bytes that texts encoded together take, about
PER_CHARACTER = 12  # of these bytes, about
TOGETHER = 5_000  # bytes of different words or pieces that the tokenizer gets at once
MARK = "\0"  # a token of its own between words
# Words of printable ASCII and Western European letters. "<" may begin a special token.
PLAIN = "^[!-;=-~À-ÖØ-öø-ÿ]*$"
PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]| |[^ a-z0-9ß-öø-ÿ]+")  # of lower-case plain words that tokens never cross
HEAD = np.dtype([("least", "<u4"), ("values", "<u2"), ("exceptions", "<u2"), ("width", "u1")])


def pack(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit values: their number, the index of block starts, the blocks."""
    blocks = []
    for at in range(0, len(values), BLOCK):
        block = values[at:at + BLOCK].astype(np.uint32)
        least = block.min()
        above = block - least
        width = int(np.partition(above, k := int(PACKED * (len(above) - 1)))[k]).bit_length()
        large = np.flatnonzero(above >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
        kept = above.copy()
        kept[large] = 0
        size = 16 if width <= 16 else 32
        bits = np.unpackbits(kept.astype(f">u{size // 8}").view(np.uint8).reshape(len(kept), -1), axis=1)[:, size - width:]
        head = np.array([(least, len(block), len(large), width)], HEAD)
        blocks.append(head.tobytes() + np.packbits(bits).tobytes() + large.astype("<u2").tobytes() + above[large].astype("<u4").tobytes())
    starts = np.cumsum([0] + [len(b) for b in blocks]).astype("<u8")
    return np.array([len(values), len(blocks)], "<u8").tobytes() + starts.tobytes() + b"".join(blocks)


def block_of(data: bytes, number: int) -> np.ndarray:
    """Decode one block of a packed segment."""
    count = int(np.frombuffer(data, "<u8", 1, 8)[0])
    at = 16 + 8 * (count + 1) + int(np.frombuffer(data, "<u8", 1, 16 + 8 * number)[0])
    least, n, exceptions, width = np.frombuffer(data, HEAD, 1, at)[0].tolist()
    at += HEAD.itemsize
    size, used = 16 if width <= 16 else 32, (n * width + 7) // 8
    bits = np.zeros((n, size), np.uint8)
    bits[:, size - width:] = np.unpackbits(np.frombuffer(data, np.uint8, used, at), count=n * width).reshape(n, width)
    out = np.packbits(bits, axis=1).view(f">u{size // 8}").ravel().astype(np.uint32)
    where = np.frombuffer(data, "<u2", exceptions, at + used)
    out[where] = np.frombuffer(data, "<u4", exceptions, at + used + 2 * exceptions)
    return out + np.uint32(least)


def unpack(data: bytes) -> np.ndarray:
    count = int(np.frombuffer(data, "<u8", 1, 8)[0])
    return np.concatenate([block_of(data, i) for i in range(count)]) if count else np.empty(0, np.uint32)


def portions(texts: Iterable[str], characters: int) -> Iterator[list[str]]:
    """The texts in lists of about so many characters, unless a single text has more."""
    portion, size = [], 0
    for text in texts:
        portion.append(text)
        size += len(text) + 1
        if size >= characters:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def lists(starts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Lists of neighbouring values, each from its start to the next one's; the last start ends the last list."""
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values))


def joined(parts: pa.ListArray, starts: np.ndarray) -> pa.ListArray:
    """Neighbouring lists made one, each from its start to the next one's."""
    return lists(parts.offsets.to_numpy()[starts], parts.values)


def together(words: pa.StringArray, between: str) -> list[str]:
    """The words in texts of about TOGETHER bytes, with ``between`` between them."""
    number = np.cumsum(pc.binary_length(words).to_numpy() + 1, dtype=np.int64) // TOGETHER
    starts = np.flatnonzero(np.diff(number, prepend=-1))
    return pc.binary_join(lists(np.append(starts, len(words)), words), between).to_pylist()


class Encoder:
    """Encodes many texts together, and every different piece of their words only once.

    For tokenizers that never join characters across white space: they give the same ids
    for a text as for its words one after another. Those that end the last token of every
    piece with a suffix must also ignore case, cut PLAIN words at PIECES and write bytes as
    byte-level tokenizers do. Others get all words whole, which takes longer.
    """

    def __init__(self, specification: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel
        self.tokenizer = Tokenizer.from_str(specification)
        # Plain words in lower case and already cut need none of the slow first steps.
        found = json.loads(specification)
        self.merges = Tokenizer.from_str(json.dumps(
            found | {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "added_tokens": []}))
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: as_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100))}
        vocabulary, self.suffix = self.tokenizer.get_vocab(), found["model"].get("end_of_word_suffix")
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        if self.suffix:
            self.last[[i for token, i in vocabulary.items() if token.endswith(self.suffix)]] = True
        (self.mark,) = self.encoded(self.tokenizer, MARK)

    @staticmethod
    def encoded(tokenizer, *texts: str) -> np.ndarray:
        """Ids of the texts, one after another."""
        ids = [tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids for text in texts]
        return np.concatenate([np.empty(0, "<u4"), *(np.array(i, "<u4") for i in ids)])

    def as_bytes(self, text: str) -> str:
        """Lower-case plain text as the vocabulary writes it."""
        if not text.isascii():
            for letter, written in self.letters.items():
                text = text.replace(letter, written)
        return text

    def plain(self, words: pa.StringArray) -> pa.ListArray:
        """Ids of each PLAIN word."""
        cut = [piece for text in together(words, " ") for piece in PIECES.findall(" " + text.lower())]
        found = pa.array(cut, pa.string()).dictionary_encode()
        pieces = found.dictionary[1:]  # the first is the space that stands before each word
        ids = self.encoded(self.merges, *map(self.as_bytes, together(pieces, " ")))
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != len(pieces):
            raise ValueError("The tokenizer doesn't end every piece of a word with its suffix")
        before = np.flatnonzero(found.indices.to_numpy() == 0)
        return joined(lists(np.concatenate([[0, 0], ends]), ids).take(found.indices), np.append(before, len(found)))

    def marked(self, words: pa.StringArray) -> pa.ListArray:
        """Ids of each word without a MARK in it, by the whole tokenizer with a mark before each word."""
        ids = self.encoded(self.tokenizer, *(f"{MARK} {text}" for text in together(words, f" {MARK} ")))
        kept = ids != self.mark
        return lists(np.append(np.cumsum(kept)[~kept], kept.sum()), ids[kept])

    def single(self, words: pa.StringArray) -> pa.ListArray:
        return pa.array([self.encoded(self.tokenizer, w) for w in words.to_pylist()], pa.list_(pa.uint32()))

    def words(self, words: pa.StringArray) -> pa.ListArray:
        """Ids of each word, by the fastest way that is right for it."""
        ways = (self.plain, self.marked, self.single)
        way = np.where(pc.match_substring(words, MARK), 2, 1)
        if self.suffix:
            way[pc.match_substring_regex(words, PLAIN)] = 0
        ids = pa.concat_arrays([encode(words.filter(pa.array(way == i))) for i, encode in enumerate(ways)])
        return ids.take(pa.array(np.argsort(np.argsort(way, kind="stable"))))

    def ids(self, texts: Iterable[str | None]) -> list[bytes]:
        """Little-endian ids of each whole text; none for a null or empty one."""
        out = []
        for portion in portions((text or "" for text in texts), MEMORY // PER_CHARACTER):
            split = pc.split_pattern(pc.replace_substring(pa.array(portion, pa.string()), "\n", " "), " ")
            words = split.values.dictionary_encode()
            codes = joined(self.words(words.dictionary).take(words.indices), split.offsets.to_numpy())
            data, ends = codes.values.to_numpy().tobytes(), (4 * codes.offsets.to_numpy().astype(np.int64)).tolist()
            out += [data[start:end] for start, end in pairwise(ends)]
        return out


@lru_cache(maxsize=1)
def encoder_of(specification: str) -> Encoder:
    """The worker's encoder, which outlives a task."""
    return Encoder(specification)


def write_segments(docs: DataFrame, specification: str, folder: str, end: int = END) -> None:
    """Write the ids of all texts, each followed by ``end``, to ``folder``.

    ``specification`` is the tokenizer's JSON text. Documents with equal doc_id are ordered
    by a hash of their text; a null doc_id comes first.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(specification)

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = encoder_of(shared.value), TaskContext.get().partitionId()
        stop, start, held, size = np.array([end], "<u4").tobytes(), 0, [], 0

        def row() -> pd.DataFrame:
            lengths = [len(x) // 4 for _, x in held]
            data = pack(np.frombuffer(b"".join(x for _, x in held), "<u4"))
            return pd.DataFrame({"part": [part], "start": [start], "ids": [sum(lengths)],
                                 "doc_ids": [[d for d, _ in held]], "lengths": [lengths], "data": [data]})
        for b in batches:
            for doc_id, code in zip(b.doc_id, encoder.ids(b.text)):
                code += stop
                if held and size + len(code) // 4 > SEGMENT:
                    yield row()
                    start, held, size = start + size, [], 0
                held.append((None if pd.isna(doc_id) else int(doc_id), code))
                size += len(code) // 4
        if held:
            yield row()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInPandas(segments, "part int, start long, ids long, doc_ids array<long>, lengths array<long>, data binary").write.parquet(f"{folder}/segments")
    # Where each part begins among all ids: one row per part.
    sizes = sorted(map(tuple, spark.read.parquet(f"{folder}/segments").groupBy("part").agg(F.sum("ids")).collect()))
    begins = np.cumsum([0] + [n for _, n in sizes]).tolist()
    spark.createDataFrame([(p, b) for (p, _), b in zip(sizes, begins)], "part int, begin long").write.parquet(f"{folder}/parts")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all segments: doc_id, start (ids before the document), n_tokens and ids_crc32."""
    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for s in b.itertuples():
                ids, ends = unpack(s.data).astype("<u4"), np.cumsum(s.lengths)
                starts = ends - s.lengths
                yield pd.DataFrame({"doc_id": pd.array([None if pd.isna(d) else int(d) for d in s.doc_ids], "Int64"),
                                    "start": s.begin + s.start + starts, "n_tokens": s.lengths,
                                    "ids_crc32": [zlib.crc32(ids[x:y].tobytes()) for x, y in zip(starts, ends)]})
    return (spark.read.parquet(f"{folder}/segments").join(spark.read.parquet(f"{folder}/parts"), "part")
            .select("begin", "start", "doc_ids", "lengths", "data")
            .mapInPandas(decoded, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def tokenized(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the documents' ids to a new folder and return what reading it back gives.

    ``tokenizer`` is the path of a tokenizer's JSON file on the driver; by default the word
    tokenizer in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        specification = file.read()
    folder = fresh_folder(docs.sparkSession, "token-segments")
    write_segments(docs, specification, folder)
    return read_documents(docs.sparkSession, folder)


def run_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, length and checksum of every document's ids, from the written segments."""
    return tokenized(read(spark, base_dir, "documents"))
