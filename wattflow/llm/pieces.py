"""SentencePiece encoding and decoding, with giant documents split over tasks.

A byte-pair model joins neighbouring characters and pieces, best score first.
Its result is the only row of pieces in which every two neighbours stay apart
when they are encoded on their own: the first join over the edge between two
pieces needs nothing but these two.  So a text can be walked piece by piece,
where a step between neighbours that stay apart scores 0 and any other minus
infinity.  The effect of a chunk of text on the walk is a matrix over *boundary
states* (the piece that reaches the boundary), and chunks combine by the
max-plus matrix product.  A giant document is cut into chunks; each yields its
matrix; one pass over the matrices fixes the state at every boundary; then
every chunk finds its own pieces, independently of the others.  The ids are
those of the model, wherever a text is cut.

Blanks are written as U+2581 and one is put before the text, as the vocabulary
expects.  Characters without a piece, and U+2581 itself, become byte pieces, so
decoding always gives back the text.

Pieces never go on over the end of a word, so the texts of a batch are cut into
words first and every distinct word is encoded once.
"""

from __future__ import annotations

import heapq
import re
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattflow.llm.batches import annotate, free_name, small_batches
from wattflow.session import reliable_checkpoint

BLANK = "▁"
#: Longer texts are split into chunks of so many characters.
CHUNK_CHARS = 1 << 16
#: Pairs of pieces remembered per task.
KNOWN_PAIRS = 100_000
#: Words remembered per task with their ids.
KNOWN_WORDS = 500_000
#: The model takes longer per character for long texts, so it is given about so many bytes of words at a time.
WORDS_TOGETHER = 1 << 12
NEVER = -np.inf
#: A word with the blanks before it; pieces never go on over the end of one.
WORD = re.compile(r" *[^ ]+| +")

#: Pieces that end at each place of a text, with a bit for every entry state that leads there.
Reached = list[dict[str | None, int]]


@dataclass
class Vocabulary:
    """A model with its pieces, their ids and scores; ``reach`` is the length of the longest piece."""

    model: object
    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    texts: list[bytes]
    reach: int
    apart: dict[tuple[str | None, str], bool] = field(default_factory=dict)
    known: tuple[pa.BinaryArray, pa.ListArray] | None = None

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of bytes that each id stands for."""
        return np.array([len(t) for t in self.texts])

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a SentencePiece model of the byte-pair kind."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces, byte_ids, texts = {}, [0] * 256, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                texts.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                texts.append(b"")
            else:
                plain, score = piece.replace(BLANK, " "), model.get_score(i)
                if re.search("[^ ] ", plain):
                    raise ValueError(f"piece {piece!r} goes on over the end of a word")
                if score % 1:
                    raise ValueError("the model is not of the byte-pair kind: its scores are no ranks")
                pieces[plain] = (i, score)
                texts.append(plain.encode())
        return cls(model, pieces, byte_ids, texts, max(map(len, pieces)))

    def join(self, text: str) -> list[str]:
        """The pieces of ``text``: the best join first, of equal ones the leftmost."""
        parts, after, before = list(text), list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        pieces, waiting = self.pieces, []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                both = parts[i] + parts[after[i]]
                if found := pieces.get(both):
                    heapq.heappush(waiting, (-found[1], i, both))

        for i in range(len(parts)):
            offer(i)
        while waiting:
            _, i, both = heapq.heappop(waiting)
            j = after[i]
            if parts[i] and j < len(parts) and parts[i] + parts[j] == both:
                parts[i], parts[j], after[i] = both, "", after[j]
                if after[j] < len(parts):
                    before[after[j]] = i
                offer(before[i])
                offer(i)
        return [p for p in parts if p]

    def ids(self, part: str) -> list[int]:
        found = self.pieces.get(part)
        return [found[0]] if found else [self.byte_ids[b] for b in part.encode()]

    def words(self, text: str) -> list[int]:
        """The ids of whole words; ``text`` begins with a blank or is empty.

        The model reads U+2581 as a blank, so words of a text that has it are joined here.
        """
        if BLANK not in text:
            return self.model.encode(text[1:])
        return [i for word in WORD.findall(text) for i in self.joined_ids(word)]

    def joined_ids(self, word: str) -> list[int]:
        return [i for part in self.join(word) for i in self.ids(part)]

    def encode(self, text: str) -> list[int]:
        """The model's ids; none for an empty text."""
        return self.words(" " + text) if text else []

    def encode_all(self, texts: list[bytes]) -> list[np.ndarray]:
        """``encode`` for many texts."""
        words, ends = cut_words(texts)
        found = words.dictionary_encode()
        distinct, known = found.dictionary, self.known or (words[:0], pa.array([], pa.list_(pa.int32())))
        place = pc.index_in(distinct, known[0])
        new = distinct.filter(place.is_null())
        every = pa.concat_arrays([known[1], self._word_ids(new)])
        if len(every) <= KNOWN_WORDS:
            self.known = pa.concat_arrays([known[0], new]), every
        place = place.fill_null(-1).to_numpy(zero_copy_only=False).copy()
        place[place < 0] = np.arange(len(known[0]), len(every))
        ids = every.take(pa.array(place).take(found.indices))
        return np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[ends[:-1]])

    def _word_ids(self, words: pa.BinaryArray) -> pa.ListArray:
        """The ids of each of some distinct words, which all begin with a blank."""
        # The model drops a lone blank and reads U+2581 as one.
        odd = pc.or_(pc.match_substring(words, BLANK), pc.ends_with(words, " "))
        plain = words.filter(pc.invert(odd))
        content = b"".join(plain.to_pylist())
        ends = np.cumsum(pc.binary_length(plain).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = [0, *ends[:-1][np.diff(ends // WORDS_TOGETHER) > 0].tolist(), len(content)]
        together = self.model.encode([content[a + 1:b].decode() for a, b in zip(cuts, cuts[1:])], num_threads=1)
        ids = np.fromiter(chain.from_iterable(together), np.int32)
        # The pieces cover the words' bytes in order, which tells where the ids of each word end.
        stops = np.searchsorted(np.cumsum(self.sizes[ids]), ends, "right")
        of_plain = pa.ListArray.from_arrays(pa.array(np.r_[0, stops], pa.int32()), pa.array(ids))
        of_odd = pa.array([self.joined_ids(w.decode()) for w in words.filter(odd).to_pylist()], pa.list_(pa.int32()))
        order = np.argsort(odd.to_numpy(zero_copy_only=False), kind="stable")
        return pa.concat_arrays([of_plain, of_odd]).take(pa.array(np.argsort(order)))

    def decode_all(self, lists: pa.ListArray) -> list[bytes]:
        """The texts that lists of ids stand for; none for a null."""
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        parts = pa.array(self.texts, pa.large_binary()).take(lists.flatten())
        places = np.frombuffer(parts.buffers()[1], np.int64, len(parts) + 1)[np.r_[0, np.cumsum(sizes, dtype=np.int64)]].tolist()
        content = memoryview(parts.buffers()[2] or b"")
        return [bytes(content[start + 1:end]) for start, end in zip(places, places[1:])]

    def stay_apart(self, left: str | None, right: str) -> bool:
        """Whether two neighbouring pieces are the encoding of their joint text; None stands for the start of a word."""
        found = self.apart.get((left, right))
        if found is None:
            if len(self.apart) >= KNOWN_PAIRS:
                self.apart.clear()
            found = self.join((left or "") + right) == ([left, right] if left else [right])
            self.apart[left, right] = found
        return found

    def crossing(self, behind: str, ahead: str) -> list[tuple[int, str | None]]:
        """The states at a boundary: pieces that begin before it, with the characters they cover after it."""
        if not behind:
            return [(0, None)]
        found = []
        for back in range(1, min(self.reach, len(behind)) + 1):
            for over in range(min(self.reach - back, len(ahead)) + 1):
                part = behind[-back:] + ahead[:over]
                if part in self.pieces or len(part) == 1:
                    found.append((over, part))
        return found

    def walk(self, text: str, entries: list[tuple[int, str | None]], stop: int) -> Reached:
        """The pieces that can follow the ``entries``, up to those that begin before ``stop``."""
        reached: Reached = [{} for _ in range(len(text) + 1)]
        for bit, (over, piece) in enumerate(entries):
            if over <= len(text):
                reached[over][piece] = 1 << bit
        for i in range(stop):
            if not reached[i]:
                continue
            for end in range(i + 1, min(i + self.reach, len(text)) + 1):
                part = text[i:end]
                if end > i + 1 and part not in self.pieces:
                    continue
                from_here = 0
                for left, bits in reached[i].items():
                    if self.stay_apart(left, part):
                        from_here |= bits
                if from_here:
                    reached[end][part] = reached[end].get(part, 0) | from_here
        return reached

    def back(self, reached: Reached, end: int, piece: str | None, bit: int) -> list[int]:
        """The ids on the way from an entry to ``piece``, which ends at ``end``."""
        steps = []
        while piece is not None and len(piece) <= end:
            steps.append(self.ids(piece))
            end -= len(piece)
            piece = next(left for left, bits in reached[end].items() if bits >> bit & 1 and self.stay_apart(left, piece))
        return list(chain.from_iterable(reversed(steps)))

    def _inner_words(self, chunk: str) -> tuple[int, int]:
        """Where the first word that starts inside ``chunk`` begins, and the last one; equal if there is none."""
        starts = [m.start() + 1 for m in (re.search("[^ ] ", chunk),) if m]
        return (starts[0], max(m.start() + 1 for m in re.finditer("[^ ] ", chunk))) if starts else (0, 0)

    def transfer(self, behind: str, chunk: str, ahead: str) -> np.ndarray:
        """Score from each entry state to each exit state of a chunk, which lies between ``behind`` and ``ahead``."""
        entries, exits, n = self.crossing(behind, chunk[:self.reach]), self.crossing(chunk[-self.reach:], ahead), len(chunk)
        first, last = self._inner_words(chunk)
        if first:  # whatever the entry, the words inside begin anew
            ends = self.walk(chunk[:first], entries, first)[first].values()
            enter = [any(bits >> e & 1 for bits in ends) for e in range(len(entries))]
            after = self.walk(chunk[last:] + ahead, [(0, None)], n - last)
            possible = np.outer(enter, [piece in after[n - last + over] for over, piece in exits])
        else:
            after = self.walk(chunk + ahead, entries, n)
            possible = np.array([[after[n + over].get(piece, 0) >> e & 1 for over, piece in exits] for e in range(len(entries))])
        return np.where(possible, 0.0, NEVER)

    def between(self, behind: str, chunk: str, ahead: str, entry: int, leave: int) -> list[int]:
        """The ids of the pieces that begin in a chunk, once the states at both its ends are known."""
        entries, n = self.crossing(behind, chunk[:self.reach]), len(chunk)
        over, piece = self.crossing(chunk[-self.reach:], ahead)[leave]
        first, last = self._inner_words(chunk)
        if not first:
            return self.back(self.walk(chunk + ahead, entries, n), n + over, piece, entry)
        start = self.walk(chunk[:first], entries, first)
        end = next(p for p, bits in start[first].items() if bits >> entry & 1)
        return [*self.back(start, first, end, entry), *self.words(chunk[first:last]),
                *self.back(self.walk(chunk[last:] + ahead, [(0, None)], n - last), n - last + over, piece, 0)]


def cut_words(texts: list[bytes]) -> tuple[pa.BinaryArray, np.ndarray]:
    """The words of all texts, each with the blanks before it, and how many there are up to the end of each text."""
    content = np.frombuffer(b"".join([b" " + t for t in texts if t]), np.uint8)
    sizes = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
    ends, begins = np.cumsum(sizes), content == ord(" ")
    begins[1:] &= content[:-1] != ord(" ")
    begins[(ends - sizes)[sizes > 0]] = True
    starts = np.flatnonzero(begins)
    places = np.append(starts, len(content)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(content)])
    return words, np.searchsorted(starts, ends)


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product: the matrix of two neighbouring chunks taken together."""
    return (a[:, :, None] + b[None, :, :]).max(1)


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at each chunk's start and at the end of the last, on the best walk through all chunks."""
    reached = [np.zeros((1, 1))]
    for m in matrices:
        reached.append(combine(reached[-1], m))
    states = [int(np.argmax(reached[-1]))]
    for m, before in zip(reversed(matrices), reversed(reached[:-1])):
        states.append(int(np.argmax(before[0] + m[:, states[-1]])))
    return states[::-1]


def _encode_giants(texts: DataFrame, shared, size: int) -> DataFrame:
    """(``digest``, ``ids``) of distinct long texts (``digest``, ``text``)."""

    def cut(batches):
        reach = shared.value.reach
        least = max(size, reach)
        for batch in batches:
            for digest, text in zip(batch.column("digest").to_pylist(), batch.column("text").to_pylist()):
                text = " " + text
                # No chunk is shorter than a piece: the last one takes up the rest.
                starts = [*range(0, max(len(text) - least, 0) + 1, least), len(text)]
                for k, (s, e) in enumerate(zip(starts, starts[1:])):
                    yield pa.RecordBatch.from_pydict({
                        "digest": [digest], "k": pa.array([k], pa.int32()), "behind": [text[max(s - reach, 0):s]],
                        "chunk": [text[s:e]], "ahead": [text[e:e + reach]]})

    chunks = reliable_checkpoint(texts.mapInArrow(cut, "digest string, k int, behind string, chunk string, ahead string").repartition(
        "digest", "k"))

    def transfers(batches):
        for batch in batches:
            own = [shared.value.transfer(*t) for t in zip(*[batch.column(c).to_pylist() for c in ("behind", "chunk", "ahead")])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), batch.column("k"), pa.array([len(m) for m in own], pa.int32()),
                 pa.array([m.tobytes() for m in own], pa.binary())], ["digest", "k", "entries", "matrix"])

    def scan(rows: pd.DataFrame) -> pd.DataFrame:
        # A text of at most 2 GB has at most 32,768 chunks, and their matrices take a few KB each.
        rows = rows.sort_values("k")
        states = boundary_states([np.frombuffer(m, float).reshape(n, -1) for n, m in zip(rows["entries"], rows["matrix"])])
        return pd.DataFrame({"digest": rows["digest"], "k": rows["k"], "entry": states[:-1], "leave": states[1:]})

    states = chunks.mapInArrow(transfers, "digest string, k int, entries int, matrix binary").groupBy("digest").applyInPandas(
        scan, "digest string, k int, entry int, leave int")

    def trace(batches):
        for batch in batches:
            rows = zip(*[batch.column(c).to_pylist() for c in ("behind", "chunk", "ahead", "entry", "leave")])
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), batch.column("k"),
                 pa.array([shared.value.between(*r) for r in rows], pa.list_(pa.int32()))], ["digest", "k", "ids"])

    traced = chunks.join(states, ["digest", "k"]).mapInArrow(trace, "digest string, k int, ids array<int>")
    return traced.groupBy("digest").agg(F.array_sort(F.collect_list(F.struct("k", "ids"))).alias("parts")).select(
        "digest", F.flatten("parts.ids").alias("ids"))


def encode(documents: DataFrame, vocabulary: Vocabulary, into: str, *, text: str = "text",
           chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``documents`` with a column ``into`` of piece ids; null and empty texts have none.

    Texts of more than ``chunk_chars`` characters are encoded in chunks, each
    distinct text once.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    found, digest, key = free_name(documents, "found"), free_name(documents, "text_digest"), "digest"

    def start():
        return lambda texts: {"ids": shared.value.encode_all(texts)}

    long = F.coalesce(F.length(text), F.lit(0)) > chunk_chars
    short = annotate(documents.where(~long), text, found, [("ids", pa.list_(pa.int32()))], start)
    giants = documents.where(long).withColumn(digest, F.sha2(F.col(text).cast("binary"), 256))
    encoded = _encode_giants(giants.select(F.col(digest).alias(key), F.col(text).alias("text")).dropDuplicates([key]),
                             shared, chunk_chars).toDF("giant_digest", "giant_ids")
    giants = giants.join(encoded, giants[digest] == encoded["giant_digest"])
    return short.select(*documents.columns, F.col(found)["ids"].alias(into)).unionByName(
        giants.select(*[giants[c] for c in documents.columns], encoded["giant_ids"].alias(into)))


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str, into: str) -> DataFrame:
    """``encoded`` with a column ``into``: the text that the piece ids of the column ``ids`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        for batch in small_batches(batches):
            texts = shared.value.decode_all(batch.column(ids))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())],
                                             [*batch.schema.names, into])

    return encoded.mapInArrow(run, encoded.withColumn(into, F.lit("")).schema)
