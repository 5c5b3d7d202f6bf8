"""Byte-level BPE encoding and decoding by speculation and verification.

A byte-level BPE vocabulary is a list of merges, each of which joins two tokens
into a longer one; encoding a word applies the best-ranked merge again and
again. Running that loop for every word is slow, so this encoder guesses first:

1. *Speculate*: each word is cut greedily into the longest tokens it starts with.
2. *Verify*: a cut is the true encoding exactly when no merge would ever cross
   the border between two neighbouring tokens. All neighbouring pairs of a batch
   are tested together with array operations (:meth:`Vocabulary.compatible`).
3. Only words with a failing pair go through exact merging.

Texts are cut into words, and words looked up, with array operations over about
``BATCH_CHARS`` characters at a time. Words repeat, so their ids are kept in a
table per Python worker, keyed by a 64-bit hash and emptied when it is full. A text
with more words than the table holds gets a larger one.

:func:`encode_documents` and :func:`decode_documents` apply this to DataFrames.
They give the ids of the ``tokenizers`` library for the same vocabulary file
(``add_special_tokens=False``): the text of a special token becomes its id.
Null text counts as empty and gives no tokens.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqscope.llm.code import share_code
from reqscope.llm.spans import Lookup, SpanHash, expand

VOCABULARY_FILE = "byte_bpe_50k.json"
BATCH_CHARS = 500_000
MAX_WORDS = 1_000_000
#: Longer words are cut one by one, as the joint steps take as long as the longest.
LONG_WORD = 64

_NO_MERGE = np.int64(1) << 40
_OTHER, _LETTER, _DIGIT, _SPACE, _END = range(5)


def byte_letters() -> dict[str, int]:
    """The printable stand-in of each byte in vocabulary files, back to the byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Letter, digit, white space or other for every code point."""
    points = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    classes = np.full(0x110000, _OTHER, dtype=np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_DIGIT, r"\p{N}+"), (_SPACE, r"\s+")):
        for m in regex.finditer(pattern, points):
            classes[m.start() : m.end()] = kind
    return classes


def word_starts(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mark where words start in joined texts; ``ends`` are the places between them.

    Words are runs of letters, of digits or of other signs, each with at most one
    space before it; English contractions; and white space, whose last character
    stands apart when a word follows.
    """
    kind = character_classes()[points]
    kind[ends] = _END
    before = np.concatenate(([_END], kind[:-1]))
    after = np.concatenate((kind[1:], [_END]))
    blank = points == 32
    joined = np.concatenate(([False], blank[:-1])) & (before == _SPACE)
    space = kind == _SPACE
    starts = np.where(space, (before != _SPACE) | (after < _SPACE), (kind != before) & ~joined)
    starts[ends] = True
    marks = np.flatnonzero((points == 39) & starts)
    if len(marks):
        ahead = np.concatenate((points, [0, 0, 0]))
        one, two = ahead[marks + 1], ahead[marks + 2]
        pair = np.zeros(len(marks), dtype=bool)
        for a, b in ("re", "ve", "ll"):
            pair |= (one == ord(a)) & (two == ord(b))
        single = np.isin(one, [ord(c) for c in "stmd"])
        found = marks[single | pair]
        starts[found + 1] = False
        starts[(found + np.where(pair, 3, 2)[single | pair])] = True
    return starts


class Vocabulary:
    """A byte-level BPE vocabulary with the tables that verification needs."""

    def __init__(self, text: str):
        spec = json.loads(text)
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        names = spec["model"]["vocab"]
        self.ids = {bytes(letters[c] for c in name): i for name, i in names.items() if name not in self.special}
        self.size = max([*self.ids.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * self.size
        for token, i in [*self.ids.items(), *((s.encode(), i) for s, i in self.special.items())]:
            self.token_bytes[i] = token
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)])

        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left = np.array([names[a] for a, _ in merges], dtype=np.int64)
        right = np.array([names[b] for _, b in merges], dtype=np.int64)
        joined = np.array([names[a + b] for a, b in merges], dtype=np.int64)
        #: rank, left and right part of each token's merge; single bytes have rank -1.
        self.rank = np.full(self.size, -1, dtype=np.int64)
        self.left, self.right = np.arange(self.size), np.arange(self.size)
        self.rank[joined], self.left[joined], self.right[joined] = np.arange(len(merges)), left, right
        self.joined = joined
        self.pairs = Lookup(len(merges) * 4)
        self.pairs.add((left * self.size + right).astype(np.uint64), np.arange(len(merges)))

        reachable = self.compatible(left, right, may_merge=True)
        own = np.ones(self.size, dtype=bool)
        for token, ok, a, b in zip(joined.tolist(), reachable.tolist(), left.tolist(), right.tolist()):
            own[token] = ok and own[a] and own[b]
        #: tokens that encode to themselves; only these can be guessed.
        self.guesses = {token: i for token, i in self.ids.items() if own[i]}
        self.hash = SpanHash()
        flat = np.frombuffer(b"".join(self.guesses), dtype=np.uint8)
        ends = np.cumsum([len(t) for t in self.guesses])
        starts = np.concatenate(([0], ends[:-1]))
        self.longest = int((ends - starts).max())
        self.tokens = Lookup(len(self.guesses) * 4)
        self.tokens.add(self.hash.of(self.hash.sums(flat), starts, ends), np.fromiter(self.guesses.values(), dtype=np.int64))
        self.forget()

    def forget(self, room: int = 0) -> None:
        """Empty the table of known words; it then has room for ``room`` words or more."""
        self.words = Lookup(max(MAX_WORDS, room) * 2)
        self.word_at, self.word_size = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        self.word_ids = np.empty(0, dtype=np.uint32)

    def pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, or a huge number where there is none."""
        rank = self.pairs.get((a * self.size + b).astype(np.uint64))
        return np.where(rank >= 0, rank, _NO_MERGE)

    def compatible(self, a: np.ndarray, b: np.ndarray, may_merge: bool = False) -> np.ndarray:
        """Whether encoding the joined text of tokens ``a`` and ``b`` gives the two back.

        The merges that built both tokens are undone, latest first, which walks
        through every pair of pieces that ever met at the border. Their merge
        would have happened if it ranks before the merge that next takes either
        piece away. With ``may_merge`` the two whole tokens may merge at last.
        """
        a, b = a.copy(), b.copy()
        ok = np.ones(len(a), dtype=bool)
        until_a, until_b = np.full(len(a), _NO_MERGE), np.full(len(a), _NO_MERGE)
        if may_merge:
            until_a = until_b = self.pair_rank(a, b)
            until_a, until_b = until_a.copy(), until_b - 1
        live = np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            met = self.pair_rank(x, y)
            # Of equal merges the leftmost is applied first.
            bad = (met < until_a[live]) & (met <= until_b[live]) & (met < _NO_MERGE)
            ok[live[bad]] = False
            rank_x, rank_y = self.rank[x], self.rank[y]
            split_x = rank_x > rank_y
            split_y = ~split_x & (rank_y >= 0)
            i, j = live[split_x], live[split_y]
            until_a[i], a[i] = rank_x[split_x], self.right[x[split_x]]
            until_b[j], b[j] = rank_y[split_y], self.left[y[split_y]]
            live = live[~bad & (split_x | split_y)]
        return ok

    def guess(self, flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cut words greedily into the longest tokens: the tokens, and whose they are."""
        sums = self.hash.sums(flat)
        at, live = starts.copy(), np.arange(len(starts))
        owners, tokens = [], []
        while len(live):
            token = np.full(len(live), -1)
            reach = np.minimum(ends[live] - at[live], self.longest)
            for size in range(int(reach.max()), 0, -1):
                i = np.flatnonzero((token < 0) & (reach >= size))
                if len(i):
                    begin = at[live[i]]
                    token[i] = found = self.tokens.get(self.hash.of(sums, begin, begin + size))
                    at[live[i]] += np.where(found >= 0, size, 0)
            owners.append(live)
            tokens.append(token)
            live = live[at[live] < ends[live]]
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(tokens)[order], owner[order]

    def merge_all(self, flat: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words exactly, all together: each step applies every word's best merge."""
        ids = self.byte_ids[flat]
        done = []
        while len(ids):
            rank = np.full(len(ids), _NO_MERGE)
            inner = np.flatnonzero(owner[1:] == owner[:-1])
            rank[inner] = self.pair_rank(ids[inner], ids[inner + 1])
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            sizes = np.diff(np.append(first, len(ids)))
            best = np.minimum.reduceat(rank, first)
            over = np.repeat(best == _NO_MERGE, sizes)
            done.append((ids[over], owner[over]))
            hits = np.flatnonzero((rank == np.repeat(best, sizes)) & ~over)
            word = owner[hits]
            hits = hits[np.concatenate(([True], word[1:] != word[:-1]))] if len(hits) else hits
            ids[hits] = self.joined[rank[hits]]
            keep = ~over
            keep[hits + 1] = False
            ids, owner = ids[keep], owner[keep]
        owner = np.concatenate([o for _, o in done])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([i for i, _ in done])[order], owner[order]

    def merge(self, word: bytes) -> list[int]:
        """Encode one word exactly; possible merges wait in a heap, so long words stay cheap."""
        ids = self.byte_ids[np.frombuffer(word, dtype=np.uint8)].tolist()
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        ranks = self.pair_rank(np.array(ids[:-1], dtype=np.int64), np.array(ids[1:], dtype=np.int64)).tolist()
        waiting = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(ranks) if r < _NO_MERGE]
        heapq.heapify(waiting)
        while waiting:
            rank, i, a, b = heapq.heappop(waiting)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = int(self.joined[rank]), -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (r := self.merges.get((ids[x], ids[y]))) is not None:
                    heapq.heappush(waiting, (r, x, ids[x], ids[y]))
        return [i for i in ids if i >= 0]

    @property
    def merges(self) -> dict[tuple[int, int], int]:
        """Rank by pair, built when the first long word needs it."""
        if not hasattr(self, "_merges"):
            self._merges = {(a, b): r for r, (a, b) in enumerate(zip(self.left[self.joined].tolist(), self.right[self.joined].tolist()))}
        return self._merges

    def learn(self, words: list[bytes], hashes: np.ndarray) -> None:
        """Encode new words together and keep their ids."""
        sizes = np.array([len(w) for w in words])
        flat = np.frombuffer(b"".join(words), dtype=np.uint8)
        ends = np.cumsum(sizes)
        short = np.flatnonzero(sizes <= LONG_WORD)
        ids, owner = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        if len(short):
            ids, owner = self.guess(flat, (ends - sizes)[short], ends[short])
            inner = np.flatnonzero(owner[1:] == owner[:-1])
            failed = np.zeros(len(short), dtype=bool)
            failed[owner[inner[~self.compatible(ids[inner], ids[inner + 1])]]] = True
            if failed.any():
                again = np.flatnonzero(failed)
                picked, which = expand((ends - sizes)[short[again]], sizes[short[again]])
                more, whose = self.merge_all(flat[picked], again[which])
                kept = ~failed[owner]
                ids, owner = np.concatenate((ids[kept], more)), np.concatenate((owner[kept], whose))
            owner = short[owner]
        for i in np.flatnonzero(sizes > LONG_WORD).tolist():
            cut = self.merge(words[i])
            ids, owner = np.concatenate((ids, cut)), np.concatenate((owner, np.full(len(cut), i)))
        order = np.argsort(owner, kind="stable")
        counts = np.bincount(owner, minlength=len(words))
        self.words.add(hashes, np.arange(len(words)) + len(self.word_at))
        self.word_at = np.concatenate((self.word_at, len(self.word_ids) + np.cumsum(counts) - counts))
        self.word_size = np.concatenate((self.word_size, counts))
        self.word_ids = np.concatenate((self.word_ids, ids[order].astype(np.uint32)))

    def encode_plain(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, special tokens taken as ordinary text."""
        joined = "\0".join(texts) + "\0"
        points = np.frombuffer(joined.encode("utf-32-le"), dtype="<u4")
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        begin = np.flatnonzero(word_starts(points, ends))
        stop = np.append(begin[1:], len(points))
        between = points[begin] == 0
        if between.any():
            # The places between texts stand alone; a real NUL may be there too.
            between &= np.isin(begin, ends)
        begin, stop = begin[~between], stop[~between]
        hashes = self.hash.of(self.hash.sums(points), begin, stop)
        known = self.words.get(hashes)
        if (new := np.flatnonzero(known < 0)).size:
            fresh, first = np.unique(hashes[new], return_index=True)
            if len(self.word_at) + len(fresh) > MAX_WORDS:
                fresh, new = np.unique(hashes, return_index=True)
                self.forget(len(fresh))
                first = np.arange(len(new))
            at = new[first]
            self.learn([joined[a:b].encode() for a, b in zip(begin[at].tolist(), stop[at].tolist())], fresh)
            known = self.words.get(hashes)
        sizes = self.word_size[known]
        ids = self.word_ids[expand(self.word_at[known], sizes)[0]]
        return np.split(ids, np.concatenate(([0], np.cumsum(sizes)))[np.searchsorted(begin, ends)][:-1])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as uint32 arrays."""
        parts, owner = [], []
        for i, text in enumerate(texts):
            for part in self.special_pattern.split(text) if self.special_pattern else [text]:
                parts.append(part)
                owner.append(i)
        out, group, size = [], [], 0
        for part in parts:
            group.append("" if part in self.special else part)
            size += len(part)
            if size > BATCH_CHARS:
                out += self.encode_plain(group)
                group, size = [], 0
        out += self.encode_plain(group) if group else []
        if len(parts) == len(texts):
            return out
        whole = [[] for _ in texts]
        for i, part, ids in zip(owner, parts, out):
            whole[i].append(np.array([self.special[part]], dtype=np.uint32) if part in self.special else ids)
        return [np.concatenate(w) for w in whole]

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are no valid UTF-8 become U+FFFD."""
        tokens = self.token_bytes
        return b"".join([tokens[i] for i in ids]).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def _load(text: str) -> Vocabulary:
    return Vocabulary(text)


def vocabulary_text(path: str | None = None) -> str:
    """Read a vocabulary file on the driver; the default is in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def shared_vocabulary(spark: SparkSession, path: str | None = None):
    """A function for tasks that returns the vocabulary, sent to each executor once."""
    share_code(spark)
    sent = spark.sparkContext.broadcast(vocabulary_text(path))
    return lambda: _load(sent.value)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode ``doc_id, text`` to ``doc_id, ids`` (binary, little-endian uint32).

    Every row gives one row, repeated ids included; other columns are ignored.
    """
    vocabulary = shared_vocabulary(docs.sparkSession, path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary()
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ids = [i.astype("<u4").tobytes() for i in encoder.encode(texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Decode ``doc_id, ids`` to ``doc_id, text``, special tokens included."""
    vocabulary = shared_vocabulary(encoded.sparkSession, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = vocabulary()
        for batch in batches:
            texts = [decoder.decode(np.frombuffer(i.as_py() or b"", dtype="<u4").tolist()) for i in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def encoding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both.

    ``n_tokens`` and ``ids_sha256`` (over the decimal ids joined by commas)
    describe the encoding, ``decoded_sha256`` the text that decoding gives back.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    vocabulary = shared_vocabulary(spark)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        coder = vocabulary()
        for batch in batches:
            counts, hashes, decoded = [], [], []
            for raw in batch.column(1):
                ids = np.frombuffer(raw.as_py(), dtype="<u4").tolist()
                counts.append(len(ids))
                hashes.append(hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(coder.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(hashes), pa.array(decoded)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return encode_documents(docs).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
