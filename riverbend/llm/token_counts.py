"""Token counts of whole texts with a SentencePiece model, huge texts in overlapping chunks.

A merge can only join characters that some piece of the vocabulary holds next
to each other.  Between two characters that no piece holds so, every encoding
of the text has a token boundary: a stable one.  Neighbouring chunks overlap.
Where both of their encodings show the same stable boundary, they are spliced:
tokens before it count in the first chunk, tokens behind it in the second.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import pairwise

from pyspark.sql import DataFrame

from riverbend.llm.texts import map_texts

# Texts up to this length are encoded at once; longer ones in chunks of it.
CHUNK_CHARS = 32_768
# Characters that two neighbouring chunks share at first.
OVERLAP_CHARS = 256

# The character offset at which each token starts, in a text.
Offsets = Callable[[str], Sequence[int]]


def count_chunked(text: str, offsets: Offsets, joined: frozenset[str], chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of ``text``, encoding about a chunk and its overlap at a time.

    ``joined`` holds all pairs of characters that stand side by side in a piece.
    If the encodings of two chunks have no stable boundary in common, their
    overlap doubles until they have one, or until it reaches the end of the text.
    """
    size, chunk = len(text), max(chunk, overlap)

    def encode(start: int, end: int) -> list[int]:
        return [start + begin for begin in offsets(text[start:end])]

    start, end, counted, total = 0, min(size, chunk + overlap), 0, 0
    left = encode(start, end)
    while end < size:
        follower, next_end = end - overlap, min(size, end + chunk)
        right = encode(follower, next_end)
        while (splice := common_boundary(text, left, right, joined)) is None and end < size:
            end = min(size, 2 * end - follower)
            left = encode(start, end)
            if next_end < min(size, end + chunk):
                next_end = min(size, end + chunk)
                right = encode(follower, next_end)
        if splice is None:
            break
        total += sum(counted <= begin < splice for begin in left)
        start, end, counted, left = follower, next_end, splice, right
    return total + sum(begin >= counted for begin in left)


def common_boundary(text: str, left: Sequence[int], right: Sequence[int], joined: frozenset[str]) -> int | None:
    """The last stable boundary that two encodings share, but for the ends of their chunks."""
    shared = set(right[1:])
    for begin in reversed(left):
        if begin <= right[0]:
            return None
        if begin in shared and text[begin - 1 : begin + 1].replace(" ", "▁") not in joined:
            return begin
    return None


@lru_cache(2)
def processor(path: str):
    """The SentencePiece model of a file, kept for later tasks of the worker."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


@lru_cache(2)
def joined_pairs(path: str) -> frozenset[str]:
    """All pairs of characters that stand side by side in a piece of the model, with spaces as ``▁``.

    Chunks can only be spliced if the model takes characters as they are and
    encodes unknown ones by their bytes; other models are refused.
    """
    model = processor(path)
    sample = "ﬁ ½\u3000e\u0301  x"
    if model.normalize(sample).lstrip("▁") != sample.replace(" ", "▁") or not any(map(model.is_byte, range(model.get_piece_size()))):
        raise ValueError("the model changes characters or lacks bytes, so boundaries cannot be proven stable")
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)))
    return frozenset(a + b for piece in pieces for a, b in pairwise(piece))


def token_starts(encoder, text: str) -> list[int]:
    """The character offset at which each token of ``text`` starts."""
    return [begin for begin, _ in encoder.encode(text, return_type="offset_mapping")["offsets"]]


def token_counts(
    df: DataFrame,
    model: str,
    limit: int,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    chunk: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """``keep`` columns, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Counts have no begin or end token.  NULL and empty texts have no bytes and
    no tokens.  Repeated rows each give their own row.
    """

    def make():
        encoder, joined = processor(model), joined_pairs(model)

        def offsets(part: str) -> list[int]:
            return token_starts(encoder, part)

        def run(texts: list) -> tuple:
            texts = [t or "" for t in texts]
            counts = [0] * len(texts)
            short = [i for i, t in enumerate(texts) if len(t) <= chunk]
            for i, ids in zip(short, encoder.encode([texts[i] for i in short], num_threads=1)):
                counts[i] = len(ids)
            for i, t in enumerate(texts):
                if len(t) > chunk:
                    counts[i] = count_chunked(t, offsets, joined, chunk, overlap)
            return [len(t.encode()) for t in texts], counts, [n > limit for n in counts]

        return run

    return map_texts(df, text, keep, "n_bytes long, n_tokens long, over_limit boolean", make)
