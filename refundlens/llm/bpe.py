"""BPE encoding through a table of distinct words, and decoding through a table of pieces.

A BPE tokenizer encodes each word by itself, and a corpus repeats its words.
So texts are split into words in Spark, every distinct word is encoded once,
and the ids are joined back to the words' positions.  Frequent words are looked
up in arrays that every task holds; rarer ones come back through a shuffled join.
Works for tokenizers that split on the pattern below and mark word ends.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from refundlens.llm.textarrays import BLOCK_CODES, ragged_take, span_hashes
from refundlens.llm.word_table import MAX_WORDS, find, frequent, gather
from refundlens.session import materialize, ship_package

#: The split pattern of the supported tokenizers.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
TOKENIZER_FILE = "word_bpe_49k.json"

_SPACE, _LETTER, _NUMBER, _OTHER, _MARK = range(5)
#: Special tokens inside a text are replaced by these code points, which no valid text holds.
_FIRST_MARK = 0xD800


def read_tokenizer(path: str) -> str:
    """The tokenizer file as JSON, checked to be of the supported kind, without truncation and padding."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    spec = json.loads(content)
    split = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0].get("pattern", {}).get("Regex")
    if split != PATTERN or spec["decoder"] is not None or not spec["model"].get("end_of_word_suffix"):
        raise ValueError(f"{path}: this tokenizer splits or joins words in another way")
    spec["truncation"] = spec["padding"] = None
    return json.dumps(spec)


@lru_cache(maxsize=2)
def _tokenizer(content: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(content)


def code_classes(content: str) -> np.ndarray:
    """Whether the tokenizer takes each code point for space, letter, number or another sign."""
    split = _tokenizer(content).pre_tokenizer.pre_tokenize_str
    out = np.full(0x110000, _MARK, np.uint8)
    for code in range(0x110000):
        if not 0xD800 <= code < 0xE000:
            pieces = split(f"a{chr(code)}{chr(code)}")
            out[code] = _NUMBER if len(pieces) == 3 else _OTHER if len(pieces) == 2 else _SPACE if pieces[0][1][1] == 1 else _LETTER
    return out


def normalise(text: str | None, specials: list[str]) -> str:
    """NFC and lower case, letter by letter, with special tokens as marks."""
    if not text:
        return ""
    if "<" in text:
        for k, special in enumerate(specials):
            text = text.replace(special, chr(_FIRST_MARK + k))
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def split_words(codes: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of ``PATTERN``."""
    kind = np.concatenate([[_SPACE], classes[codes], [_SPACE, _SPACE, _SPACE, _SPACE]]).astype(np.uint8)
    single = (kind == _NUMBER) | (kind == _MARK)
    change = np.ones(len(kind) + 1, bool)
    change[1:-1] = (kind[1:] != kind[:-1]) | single[1:]
    first, last = change[:-1] & (kind != _SPACE), change[1:] & (kind != _SPACE)
    text = np.concatenate([[32], codes, [32, 32, 32, 32]])
    quote = np.flatnonzero((text == 39) & first & last)
    if len(quote):
        one, two = text[quote + 1], text[quote + 2]
        e, l = ord("e"), ord("l")
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = (np.isin(one, [ord("r"), ord("v")]) & (two == e)) | ((one == l) & (two == l))
        for found, size in ((quote[short], 1), (quote[long], 2)):
            last[found] = first[found + 1] = False
            goes_on = ~last[found + size]
            last[found + size] = True
            first[found[goes_on] + size + 1] = True
    return np.flatnonzero(first) - 1, np.flatnonzero(last)


def _blocks(column: pa.Array, specials: list[str]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Blocks of normalised texts, each ended by a line break: joined text, code points, start of each text."""
    texts, size = [], 0
    def block():
        joined = "".join(texts)
        return joined, np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), np.cumsum([0] + [len(t) for t in texts])
    for text in column:
        texts.append(normalise(text.as_py(), specials) + "\n")
        size += len(texts[-1])
        if size > BLOCK_CODES:
            yield block()
            texts, size = [], 0
    if texts:
        yield block()


@dataclass
class Splitter:
    classes: np.ndarray
    specials: list[str]

    def words(self, column: pa.Array) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each block its text, word starts, ends and hashes, and the first word of each text."""
        for text, codes, rows in _blocks(column, self.specials):
            starts, ends = split_words(codes, self.classes)
            yield text, starts, ends, span_hashes(codes, starts, ends), np.searchsorted(starts, rows)


def _distinct(batches: Iterator[pa.RecordBatch], splitter) -> Iterator[pa.RecordBatch]:
    """The distinct words of each batch with their counts."""
    for batch in batches:
        known: dict[int, str] = {}
        counts = []
        for text, starts, ends, hashes, _ in splitter.value.words(batch.column(0)):
            values, at, n = np.unique(hashes, return_index=True, return_counts=True)
            counts.append((values, n))
            for h, a, b in zip(values.tolist(), starts[at].tolist(), ends[at].tolist()):
                if h not in known:
                    known[h] = text[a:b] if not 0xD800 <= ord(text[a]) < 0xE000 else splitter.value.specials[ord(text[a]) - _FIRST_MARK]
        values, at = np.unique(np.concatenate([v for v, _ in counts] or [np.zeros(0, np.uint64)]), return_inverse=True)
        n = np.bincount(at, np.concatenate([c for _, c in counts] or [np.zeros(0)]), len(values)).astype(np.int64)
        yield pa.record_batch([pa.array(values.view(np.int64)), pa.array([known[h] for h in values.tolist()], pa.string()), pa.array(n)],
                              names=["hash", "word", "n"])


def _encode(batches: Iterator[pa.RecordBatch], content: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = _tokenizer(content).encode_batch_fast(batch.column(1).to_pylist(), add_special_tokens=False)
        ids = [np.array(e.ids, np.uint32).tobytes() for e in found]
        yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary()), batch.column(2)], names=["hash", "ids", "n"])


@dataclass
class Pieces:
    """The vocabulary as one run of bytes, each piece followed by a space."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def join(self, ids: list[bytes | None]) -> pa.Array:
        """The text of each list of ids; ids outside the vocabulary are left out."""
        texts = []
        for value in ids:
            at = np.frombuffer(value or b"", np.uint32)
            at = at[at < len(self.sizes)]
            texts.append(ragged_take(self.data, self.starts[at], self.sizes[at])[:-1].tobytes())
        return pa.array(texts, pa.binary()).cast(pa.string())


def read_pieces(tokenizer: str) -> Pieces:
    spec = json.loads(tokenizer)
    vocabulary = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for piece, at in vocabulary.items():
        pieces[at] = piece.encode() + b" "
    sizes = np.array([len(p) for p in pieces], np.int64)
    return Pieces(np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(sizes) - sizes, sizes)


def _place_ids(batches: Iterator[pa.RecordBatch], splitter, table, pieces) -> Iterator[pa.RecordBatch]:
    """Ids of each text and the text they decode to, or the hashes of the words that the table lacks.

    A last column, if there is one, has such words' ids, as joined for the text.
    """
    for batch in batches:
        row, with_rare = 0, batch.schema.names[1] == "rare"
        for _, _, _, hashes, first in splitter.value.words(batch.column(0)):
            ids, missing = [], []
            part = batch.slice(row, len(first) - 1)
            at, known = find(table.value.hashes, hashes)
            for k in range(len(first) - 1):
                here, there = at[first[k] : first[k + 1]], known[first[k] : first[k + 1]]
                own = hashes[first[k] : first[k + 1]].view(np.int64)
                if there.all():
                    ids.append(ragged_take(table.value.ids, table.value.starts[here], table.value.sizes[here]).astype(np.uint32).tobytes())
                elif with_rare:
                    rare = {r["hash"]: r["ids"] for r in part.column(1)[k].as_py()}
                    ids.append(b"".join(table.value.ids[s : s + n].astype(np.uint32).tobytes() if ok else rare[h] for s, n, ok, h in
                                        zip(table.value.starts[here], table.value.sizes[here], there, own.tolist())))
                else:
                    ids.append(None)
                missing.append(None if ids[-1] is not None else np.unique(own[~there]).tolist())
            skip = 1 + with_rare
            yield pa.record_batch([*part.columns[skip:], pa.array(ids, pa.binary()), *([pieces.value.join(ids)] if pieces else []), pa.array(missing, pa.list_(pa.int64()))],
                                  names=[*batch.schema.names[skip:], "__ids", *(["__decoded"] if pieces else []), "__missing"])
            row += len(first) - 1


def encode(docs: DataFrame, tokenizer: str, name: str = "ids", decoded: str | None = None,
           max_words: int = MAX_WORDS) -> DataFrame:
    """``docs`` with ``text`` replaced by a binary column of token ids, as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the content of a tokenizer file (see ``read_tokenizer``).
    No special tokens are added; those written in a text become their ids.
    Null and empty texts get no ids.  All other columns are kept.  With
    ``decoded``, a column of that name has what ``decode`` makes of the ids.
    """
    spark = docs.sparkSession
    ship_package(spark)
    specials = [t["content"] for t in json.loads(tokenizer)["added_tokens"]]
    splitter = spark.sparkContext.broadcast(Splitter(code_classes(tokenizer), specials))
    words = docs.select(F.col("text").alias("__text")).mapInArrow(partial(_distinct, splitter=splitter), "hash long, word string, n long")
    words = materialize(words.groupBy("hash").agg(F.min("word").alias("word"), F.sum("n").alias("n"))
                        .mapInArrow(partial(_encode, content=tokenizer), "hash long, ids binary, n long"))
    common, complete = frequent(words, max_words)
    table = spark.sparkContext.broadcast(gather(common, _tokenizer(tokenizer).get_vocab_size()))

    others = [c for c in docs.columns if c != "text"]
    kept = [F.col(f"`{c}`") for c in others]
    fields = [docs.schema[c] for c in others]
    last = [T.StructField("__ids", T.BinaryType()), *([T.StructField("__decoded", T.StringType())] if decoded else []),
            T.StructField("__missing", T.ArrayType(T.LongType()))]
    pieces = spark.sparkContext.broadcast(read_pieces(tokenizer)) if decoded else None
    place = partial(_place_ids, splitter=splitter, table=table, pieces=pieces)
    names = {"__ids": name} | ({"__decoded": decoded} if decoded else {})
    if complete:
        done = docs.select(F.col("text").alias("__text"), *kept).mapInArrow(place, T.StructType(fields + last))
        return done.drop("__missing").withColumnsRenamed(names)
    keyed = docs.withColumn("__row", F.xxhash64(*kept, "text"))
    row = T.StructField("__row", T.LongType())
    first = materialize(keyed.select(F.col("text").alias("__text"), *kept, "__row").mapInArrow(place, T.StructType([*fields, row, *last])))
    rare = (first.where("__ids is null").select("__row", F.explode("__missing").alias("hash")).distinct()
            .join(words.select("hash", "ids"), "hash").groupBy("__row").agg(F.collect_list(F.struct("hash", "ids")).alias("rare")))
    rest = (keyed.join(rare, "__row").select(F.col("text").alias("__text"), "rare", *kept)
            .mapInArrow(place, T.StructType(fields + last)))
    return first.where("__ids is not null").drop("__row").union(rest).drop("__missing").withColumnsRenamed(names)


def decode(encoded: DataFrame, tokenizer: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """``encoded`` with the column ``ids`` replaced by the text of its pieces, joined by single spaces.

    Each id is joined with its piece; the vocabulary is a table of fixed size
    that every task holds.  Ids outside it are left out.  Null ids give an empty text.
    """
    ship_package(encoded.sparkSession)
    pieces = encoded.sparkSession.sparkContext.broadcast(read_pieces(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 200) for b in batches for k in range(0, b.num_rows, 200)):
            yield pa.record_batch([*batch.columns[1:], pieces.value.join(batch.column(0).to_pylist())], names=[*batch.schema.names[1:], name])

    others = [c for c in encoded.columns if c != ids]
    schema = T.StructType([encoded.schema[c] for c in others] + [T.StructField(name, T.StringType())])
    return encoded.select(F.col(ids).alias("__ids"), *(F.col(f"`{c}`") for c in others)).mapInArrow(run, schema)


def load_default(folder: str | None = None) -> str:
    """The lower-casing word tokenizer from ``folder``, which defaults to TOKENIZER_DIR."""
    return read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Number of tokens and SHA-256 of ids and decoded text of every row of ``docs`` (``doc_id``, ``text``)."""
    encoded = encode(docs.select("doc_id", "text"), tokenizer, decoded="decoded")
    return encoded.select("doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of the tokens of every document, encoded with the tokenizer in TOKENIZER_DIR."""
    return digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), load_default())
