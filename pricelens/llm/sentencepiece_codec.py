"""SentencePiece encoding and decoding of whole texts with a merge-type vocabulary.

The encoder keeps an agenda of adjacent symbol pairs ordered by the score of
the piece they form, and merges the best pair until none is left.  No piece
of such a vocabulary reaches over the start of a word, so the words of a text
are encoded one by one and each worker remembers the words it has seen.  In
every Arrow batch the words met for the first time are also encoded by the
sentencepiece library; a difference stops the job.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.shared import text_batches
from pricelens.sources.tables import read

SPACE = "▁"
WORD = re.compile(f"\n[^{SPACE}\n]*|{SPACE}+[^{SPACE}\n]*")
WORDS_REMEMBERED = 400_000
SHORT_WORD = 24
WORDS_PER_COMPARISON = 100
OUTPUT_BYTES = 8 << 20
SCHEMA = "doc_id long, n_tokens long, ids binary, decoded string"


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class PieceEncoder:
    """Encodes texts word by word with the pieces of one vocabulary.

    A word is what starts at a space or a line end and reaches to the next
    one.  Words are remembered without their leading space, in two
    generations, so the memory they take is bounded.
    """

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = {i for i in range(len(sp)) if sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i)}
        self.ids = {sp.id_to_piece(i): i for i in range(len(sp)) if i not in special}
        self.cost = {piece: -sp.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if sp.normalize("a") != SPACE + "a" or any(
            len(p) > 1 and ("\n" in p or SPACE in p.lstrip(SPACE)) for p in self.ids
        ):
            raise ValueError("this vocabulary has pieces that reach over the start of a word or line")
        self.begin, self.end = packed([sp.bos_id()]), packed([sp.eos_id()])
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self._tabulate_pairs()

    def _tabulate_pairs(self) -> None:
        """Sorted keys of all symbol pairs that form a piece, with that piece's cost and id."""
        pairs = sorted(
            (self.ids[p[:i]] * len(self.library) + self.ids[p[i:]], self.cost[p], at)
            for p, at in self.ids.items() for i in range(1, len(p)) if p[:i] in self.ids and p[i:] in self.ids
        )
        self.pair_keys = np.array([k for k, _, _ in pairs] + [np.iinfo(np.int64).max])
        self.pair_cost = np.array([c for _, c, _ in pairs] + [np.inf])
        self.pair_piece = np.array([at for _, _, at in pairs] + [-1])
        self.char_ids = np.full(0x110000, -1, np.int64)
        for p, at in self.ids.items():
            if len(p) == 1:
                self.char_ids[ord(p)] = at

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cost and id of the pieces that two symbols form; infinite cost where there is none."""
        key = np.where((left < 0) | (right < 0), -1, left * len(self.library) + right)
        at = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[at] == key, self.pair_cost[at], np.inf), self.pair_piece[at]

    def merge_long(self, word: str) -> list[int]:
        """Ids of one word of any length and script, with the agenda as a heap."""
        symbols: list[str] = list(word)
        before = list(range(-1, len(word) - 1))
        after = [*range(1, len(word)), -1]
        agenda: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            piece = symbols[left] + symbols[right]
            if piece in self.cost:
                heapq.heappush(agenda, (self.cost[piece], left, right, piece))

        for i in range(1, len(word)):
            offer(i - 1, i)
        while agenda:
            _, left, right, piece = heapq.heappop(agenda)
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != piece:
                continue  # one of the two has been merged meanwhile
            symbols[left], symbols[right] = piece, ""
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
                offer(left, after[left])
            if before[left] >= 0:
                offer(before[left], left)
        out: list[int] = []
        for s in filter(None, symbols):
            out += [self.ids[s]] if s in self.ids else [self.byte_ids[b] for b in s.encode()]
        return out

    def merge_short(self, words: list[str]) -> list[bytes]:
        """Packed ids of many short words at once: one agenda per row, all rows merge their best pair together."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width = int(lengths.max())
        inside = np.arange(width) < lengths[:, None]
        symbols = np.full((len(words), width + 1), -1, np.int64)
        symbols[:, :width][inside] = self.char_ids[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        rows, done = np.arange(len(words)), np.full((len(words), width), -1, np.int64)
        cost, piece = self._pairs(symbols[:, :-1], symbols[:, 1:])
        place = np.arange(width)
        while len(rows):
            best = cost.argmin(axis=1)  # the leftmost of equals
            open_ = np.isfinite(cost[np.arange(len(rows)), best])
            done[rows[~open_]] = symbols[~open_, :width]
            rows, symbols, cost, piece, best = rows[open_], symbols[open_], cost[open_], piece[open_], best[open_]
            if not len(rows):
                break
            r = np.arange(len(rows))
            symbols[r, best] = piece[r, best]
            close_up = np.minimum(place + (place > best[:, None]), width)
            symbols[:, :width] = np.take_along_axis(symbols, close_up, 1)
            close_up = np.minimum(close_up, width - 1)
            cost, piece = np.take_along_axis(cost, close_up, 1), np.take_along_axis(piece, close_up, 1)
            cost[:, -1] = np.inf
            cost[r, best], piece[r, best] = self._pairs(symbols[r, best], symbols[r, best + 1])
            has_left = r[best > 0]
            at = best[has_left] - 1
            cost[has_left, at], piece[has_left, at] = self._pairs(symbols[has_left, at], symbols[has_left, at + 1])
        kept = done >= 0
        ends = (4 * kept.sum(axis=1).cumsum()).tolist()
        flat = done[kept].astype("<u4").tobytes()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def _fully_covered(self, words: list[str]) -> np.ndarray:
        """Which words consist of characters that are pieces themselves."""
        known = self.char_ids[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")] >= 0
        starts = np.cumsum([0, *map(len, words[:-1])])
        return np.logical_and.reduceat(known, starts)

    def learn(self, words: set[str]) -> None:
        """Encode new words and compare them with the library's encoding of the same words."""
        for w in [w for w in words if w in self.older]:
            self.recent[w] = self.older[w]
            words.remove(w)
        if not words:
            return
        fresh = sorted(words, key=len)
        full = [w if w[:1] == "\n" else SPACE + w for w in fresh]
        short = [len(f) <= SHORT_WORD and ok for f, ok in zip(full, self._fully_covered(full))]
        many = [f for f, s in zip(full, short) if s]
        merged = iter([x for i in range(0, len(many), 4096) for x in self.merge_short(many[i : i + 4096])])
        ids = [next(merged) if s else packed(self.merge_long(f)) for f, s in zip(full, short)]
        self.recent.update(zip(fresh, ids))
        # Each word goes on a line of its own; the first line holds the space that the library puts before a text.
        first, line_end = packed(self.merge_long(SPACE)), packed(self.merge_long("\n"))
        lines = ["\n" * (f[0] != "\n") + f.replace(SPACE, " ") for f in full]
        ours = [line_end * (f[0] != "\n") + i for f, i in zip(full, ids)]
        n = WORDS_PER_COMPARISON
        theirs = self.library.encode(["".join(lines[i : i + n]) for i in range(0, len(lines), n)], num_threads=1)
        if any(first + b"".join(ours[i * n : i * n + n]) != packed(t) for i, t in enumerate(theirs)):
            raise ValueError("the library encodes these words differently; is this a merge-type vocabulary?")

    def words(self, text: str) -> list[str]:
        """The words of a text, each without the space it starts with."""
        plain = self.library.normalize(text)
        marked = plain.replace("\n", SPACE + "\n")
        if SPACE + SPACE in marked:
            return [w if w[0] == "\n" else w[1:] for w in WORD.findall(plain)]
        return marked.split(SPACE)[1:]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text, with the begin and end ids."""
        if len(self.recent) > WORDS_REMEMBERED:
            self.older, self.recent = self.recent, {}
        split = [self.words(t) for t in texts]
        unseen: set[str] = set()
        for words in split:
            unseen.update(words)
        self.learn(unseen.difference(self.recent))
        known = self.recent.__getitem__
        return [self.begin + b"".join(map(known, words)) + self.end for words in split]


_encoders: dict[int, PieceEncoder] = {}


def encoder(model: bytes) -> PieceEncoder:
    """The worker's encoder for a vocabulary; it outlives a task, so its words serve the next one."""
    key = hash(model)
    if key not in _encoders:
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


def encode_and_decode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text and the text that they decode to.

    Returns ``doc_id``, ``n_tokens`` (begin and end ids included), ``ids``
    (packed little-endian unsigned 32-bit integers) and ``decoded``.  A null
    text counts as empty and gives the begin and end ids alone; null ids and
    repeated rows pass through; other columns are not read.
    """
    text_batches(docs.sparkSession)
    with open(model_path, "rb") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(model)
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            at = 0
            while at < len(texts):
                stop, size = at, 0
                while stop < len(texts) and (stop == at or size + len(texts[stop]) < OUTPUT_BYTES // 4):
                    size += len(texts[stop])
                    stop += 1
                packed = enc.encode(texts[at:stop])
                decoded = [enc.library.decode(np.frombuffer(p, "<u4").tolist()) for p in packed]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids[at:stop], pa.int64()), pa.array([len(p) // 4 for p in packed], pa.int64()),
                     pa.array(packed, pa.binary()), pa.array(decoded, pa.string())],
                    names=["doc_id", "n_tokens", "ids", "decoded"],
                )
                at = stop

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(run, SCHEMA)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of the ids and of the decoded text of every document."""
    coded = encode_and_decode(read(spark, base_dir, "documents"), default_model())
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
