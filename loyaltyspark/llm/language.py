"""Language identification by compression.

Each language has a zstandard dictionary: raw text of labelled documents. A
text is compressed with every dictionary, and the language whose dictionary
makes it smallest is chosen. Where that margin is narrow, the text is
compressed again with a more thorough search, forwards and with its words in
reverse order, which also settles texts of a few words. The score is the part of the second-best size that the best dictionary
saves. Ties, foreign and evenly mixed texts save little, and are rejected. The
margin is a part of the compressed size because repetition adds length to a
text, but tells nothing more about its language.

Texts are compared as lower-case words: digits, marks and symbols tell nothing
about the language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: The labelled sample: at most so many documents and bytes for each language.
TRAINING_DOCUMENTS = 200
DICTIONARY_BYTES = 110_000
#: The texts of a language are ranked in so many parts first.
SLICES = 16
#: zstandard levels of the first and of the thorough comparison.
FAST_LEVEL, THOROUGH_LEVEL = 5, 12
#: The first margin decides if it is over so many bytes, and gives this score.
CLEAR_BYTES, CLEAR_SCORE = 4, 0.1
#: Longer texts are compressed in pieces, or they would learn from themselves more than from a dictionary.
PIECE_BYTES = 8192
#: Texts with a lower score are rejected.
MIN_SCORE = 0.05

_NO_LETTER = re.compile(r"[\W\d_]+")


def plain_words(text: str) -> bytes:
    """Lower-case words of a text, divided by single spaces."""
    return _NO_LETTER.sub(" ", text.lower()).strip().encode(errors="replace")


def train(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS, size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """A dictionary of raw text for each language of ``labelled`` (text, lang).

    Takes up to ``documents`` distinct texts of a language, chosen by a hash of
    the text, and as much of each as fills ``size`` bytes evenly. Rows without a
    language or letters are left out; an empty table gives no dictionaries.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", F.xxhash64("text").alias("key"), "text")
    found = usable.select("lang", "key", F.pmod("key", F.lit(SLICES)).alias("slice")).distinct()
    # The first of each slice, then the first of those: no task ranks all texts of a language.
    for group in (["lang", "slice"], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy("key"))).where(F.col("rank") <= documents)
    chosen = F.broadcast(found.select("lang", "key"))
    letters = F.substring(F.regexp_replace("text", r"[^\p{L}]+", " "), 1, size)
    texts = usable.join(chosen, ["lang", "key"]).groupBy("lang", "key").agg(F.min(letters).alias("text"))

    def fill(table: pa.Table) -> pa.Table:
        words = [plain_words(text) for text in table.sort_by("key")["text"].to_pylist()]
        return pa.table({"lang": table["lang"][:1], "words": pa.array([b" ".join(_even_shares(words, size))], pa.binary())})

    return {row["lang"]: bytes(row["words"]) for row in texts.groupBy("lang").applyInArrow(fill, "lang string, words binary").collect()}


def _even_shares(texts: list[bytes], size: int) -> Iterator[bytes]:
    """Cut the texts to equal lengths that fill ``size`` together as far as they can."""
    left = size
    for k, text in enumerate(sorted(texts, key=len)):
        piece = text[: left // (len(texts) - k)]
        left -= len(piece)
        yield piece


class Classifier:
    """Chooses the language whose dictionary compresses a text best."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = sorted(dictionaries)
        self._fast = [_coder(dictionaries[x], FAST_LEVEL) for x in self.languages]
        self._thorough = [_coder(dictionaries[x], THOROUGH_LEVEL) for x in self.languages]

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, score from 0 to 1). Without a letter the language is unknown, with score 0."""
        data = plain_words(text or "")
        if not data or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        pieces = [data[at : at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
        sizes = [sum(len(coder.compress(piece)) for piece in pieces) for coder in self._fast]
        margin, score = _margin(sizes)
        if margin <= CLEAR_BYTES or score < CLEAR_SCORE:
            pieces += [b" ".join(reversed(piece.split())) for piece in pieces]
            sizes = [sum(len(coder.compress(piece)) for piece in pieces) for coder in self._thorough]
            _, score = _margin(sizes)
        return self.languages[min(range(len(sizes)), key=sizes.__getitem__)], score


def _margin(sizes: list[int]) -> tuple[float, float]:
    """Bytes between the best and the second-best size, and their part of the latter.

    A single language has no rival, so its margin is always clear.
    """
    if len(sizes) < 2:
        return float("inf"), 1.0
    best, second = sorted(sizes)[:2]
    return second - best, min(1.0, (second - best) / max(1, second))


def _coder(text: bytes, level: int) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=level)
    return zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False)


def classify(documents: DataFrame, dictionaries: dict[str, bytes], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every document, from its whole text alone.

    A null or letterless text is unknown with score 0. Repeated documents are
    each classified; columns beside the two named ones are ignored.
    """
    texts, shared = documents.select(id_column, text_column), documents.sparkSession.sparkContext.broadcast(dictionaries)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Classifier(shared.value)
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(1)]
            columns = [batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[id_column, "lang_pred", "score"])

    return texts.mapInArrow(scan, f"`{id_column}` {texts.schema[0].dataType.simpleString()}, lang_pred string, score double")


def held_out() -> Column:
    """A third of the documents, by a checksum of the identifier, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def language_report(documents: DataFrame) -> DataFrame:
    """Learn from the labelled documents outside the held-out third, then classify them all."""
    dictionaries = train(documents.where(~held_out()))
    found = classify(documents, dictionaries)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", (F.col("score") < MIN_SCORE).alias("rejected"))


def remove_unclear(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents whose language is clear, with all their columns.

    Learns from the labelled ones among them. Where none is labelled, no
    language can be told and all documents stay.
    """
    at, shared = documents.columns.index("text"), documents.sparkSession.sparkContext.broadcast(train(documents.where(~held_out())))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Classifier(shared.value)
        for batch in batches:
            clear = [not model.languages or model.predict(text.as_py())[1] >= min_score for text in batch.column(at)]
            yield batch.filter(pa.array(clear, pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
