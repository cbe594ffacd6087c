"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the top character n-grams of a language or document by descending frequency. The
out-of-place distance between a document and a language is the sum of the rank differences of the
document's n-grams. N-grams have one to three characters and are extracted from lower-cased runs of
letters padded with a space on each side. Invalid UTF-8 bytes are treated as non-letters.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.llm.arrays import code_points, slice_batches
from stallbook.llm.documents import valid_utf8_text, with_results

UNDETERMINED = "und"
PROFILE_SIZE = 400

# Profiles are sent to every task, so cap their count. The cap exceeds the number of real languages.
MAX_LANGUAGES = 10_000

_BYTES_PER_BATCH = 2 << 20
_CHARACTERS_PER_SORT = 1 << 20

# Each n-gram is packed into one integer, using this many bits per code point.
_CODE_POINT_BITS = 21
_CODE_POINT_MASK = (1 << _CODE_POINT_BITS) - 1
_SPACE = ord(" ")

Profiles = Mapping[str, Sequence[str]]


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[str]]:
    """Return the ``size`` most frequent n-grams for each ``lang``, counted across all its texts.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows are counted each time.
    Frequency ties are broken by n-gram length and then by code points.
    """
    labelled = docs.dropna(subset=["lang", "text"]).select("lang", valid_utf8_text())
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    profile_rows = (
        labelled.mapInArrow(
            _count_ngrams_by_language, "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", F.row_number().over(frequency_window))
        .where(F.col("rank") <= size)
        .groupBy("lang")
        .agg(F.expr("sort_array(collect_list(struct(rank, gram))).gram"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(profile_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return {
        lang: [_decode_ngram(ngram) for ngram in ngrams]
        for lang, ngrams in sorted(profile_rows)
    }


def identify_languages(
    docs: DataFrame, profiles: Profiles, size: int = PROFILE_SIZE
) -> DataFrame:
    """Add the predicted language, ``lang_pred``, and its ``score`` to ``docs``.

    The score is 1 if the text's top ``size`` n-grams all have the same rank in the language
    profile, and 0 if the profile contains none of them. Ties are broken by language name. Null
    texts and texts without letters get 'und' with score 0, as do all texts if ``profiles`` is
    empty. Each prediction depends only on the row's text. Output columns overwrite existing
    columns of the same name.
    """

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        identifier = _LanguageIdentifier(profiles, size)
        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
        for texts in batches:
            yield pa.array(
                [identifier.nearest(text.as_py() or "") for text in texts], result_type
            )

    identify_udf = F.arrow_udf(identify, "lang_pred string, score double")
    return with_results(docs, identify_udf(valid_utf8_text()))


def filter_by_language(
    docs: DataFrame,
    profiles: Profiles,
    languages: Iterable[str] | None = None,
    min_score: float = 0.05,
) -> DataFrame:
    """Run :func:`identify_languages` and keep rows in ``languages`` (default: all profiled).

    A score below ``min_score`` means that a text barely overlaps with its nearest profile, for
    example because it uses another script. These texts are dropped, as are texts without letters.
    """
    allowed_languages = sorted(
        set(profiles if languages is None else languages) - {UNDETERMINED}
    )
    predictions = identify_languages(docs, profiles)
    return predictions.where(
        F.col("lang_pred").isin(allowed_languages) & (F.col("score") >= min_score)
    )


class _NgramCounter:
    def __init__(self):
        all_code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._letters = np.where(
            np.strings.isalpha(all_code_points.view("U1")), all_code_points, _SPACE
        )

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct encoded n-grams of ``text`` in ascending order, and their counts."""
        letters = self._letters[code_points(f" {text.lower()} ")]
        partial_counts = []
        for start in range(0, len(letters), _CHARACTERS_PER_SORT):
            chunk = letters[start : start + _CHARACTERS_PER_SORT + 2].astype(np.int64)
            packed = (
                chunk[:-2] << 2 * _CODE_POINT_BITS
                | chunk[1:-1] << _CODE_POINT_BITS
                | chunk[2:]
            )
            trigrams, counts = np.unique(
                packed[chunk[1:-1] != _SPACE], return_counts=True
            )
            # Each letter is the middle of one trigram, so shorter n-grams can be derived from it.
            ends_word = trigrams & _CODE_POINT_MASK == _SPACE
            partial_counts += [
                (trigrams >> _CODE_POINT_BITS & _CODE_POINT_MASK, counts),
                (trigrams >> _CODE_POINT_BITS, counts),
                (
                    trigrams[ends_word]
                    & (_CODE_POINT_MASK << _CODE_POINT_BITS | _CODE_POINT_MASK),
                    counts[ends_word],
                ),
                (trigrams, counts),
            ]
        ngrams, counts = map(np.concatenate, zip(*partial_counts))
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)


class _LanguageIdentifier:
    def __init__(self, profiles: Profiles, size: int):
        self._count = _NgramCounter()
        self._size = size
        self._languages = sorted(profiles)
        encoded = [
            [_encode_ngram(ngram) for ngram in profiles[lang][:size]]
            for lang in self._languages
        ]
        self._grams = np.unique(
            [np.iinfo(np.int64).max, *(ngram for ngrams in encoded for ngram in ngrams)]
        )
        # N-grams missing from a profile get a sentinel rank that always incurs the maximum penalty.
        self._ranks = np.full((len(self._grams), len(encoded)), -size, np.int32)
        for lang_index, ngrams in enumerate(encoded):
            self._ranks[np.searchsorted(self._grams, ngrams), lang_index] = np.arange(
                len(ngrams)
            )

    def nearest(self, text: str) -> tuple[str, float]:
        ngrams, counts = self._count(text)
        if not len(ngrams) or not self._languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, stable=True)[: self._size]]
        indices = np.searchsorted(self._grams, profile)
        ranks = self._ranks[np.where(self._grams[indices] == profile, indices, -1)]
        distances = np.minimum(
            np.abs(ranks.T - np.arange(len(profile))), self._size
        ).sum(axis=1)
        best = distances.argmin()
        return self._languages[best], 1 - distances[best] / (self._size * len(profile))


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    count_ngrams = _NgramCounter()
    for batch in slice_batches(batches, "text", _BYTES_PER_BATCH):
        texts_by_lang = defaultdict(list)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_lang[lang].append(text)
        for lang, texts in texts_by_lang.items():
            ngrams, counts = count_ngrams(" ".join(texts))
            langs = pa.repeat(lang, len(ngrams))
            yield pa.record_batch({"lang": langs, "gram": ngrams, "count": counts})


def _encode_ngram(ngram: str) -> int:
    return reduce(
        lambda acc, character: acc << _CODE_POINT_BITS | ord(character), ngram, 0
    )


def _decode_ngram(ngram: int) -> str:
    return (
        _decode_ngram(ngram >> _CODE_POINT_BITS) + chr(ngram & _CODE_POINT_MASK)
        if ngram
        else ""
    )
