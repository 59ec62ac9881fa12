"""Language identification using cross-parsing entropy against a labelled sample of each language."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    substring,
    when,
)

from parcelhouse.llm.arrays import TextBuffer, lengths_to_offsets
from parcelhouse.llm.cross_parsing import parsers_for
from parcelhouse.llm.frames import ColumnAliases, uniform_hash, oversampling_fraction
from parcelhouse.llm.shipping import distribute_library
from parcelhouse.sources.seeds import create_inline_table

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_EXCERPT_CHARACTERS = 256
_PARSE_BATCH_BYTES = 4 << 20

_LETTERS_AND_SPACES = bytes(
    byte if byte > 0x7F or chr(byte) in ascii_lowercase else 0x20 for byte in range(256)
)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def normalize_texts(texts: pa.Array) -> TextBuffer:
    """Lowercase each text, pad both ends with a space, and collapse each run of ASCII non-letters to one space."""
    padded = TextBuffer.of(
        pc.binary_join_element_wise(
            "", pc.utf8_lower(texts.cast(pa.string()).fill_null("")), "", " "
        )
    )
    data = np.frombuffer(padded.data.tobytes().translate(_LETTERS_AND_SPACES), np.uint8)
    mask = np.ones(len(data), bool)
    mask[1:] = (data[1:] != 0x20) | (data[:-1] != 0x20)
    mask[padded.bounds[:-1]] = True
    return TextBuffer(
        data[mask],
        lengths_to_offsets(
            np.diff(padded.bounds - np.flatnonzero(~mask).searchsorted(padded.bounds))
        ),
    )


@dataclass(frozen=True)
class LanguageModel:
    """A normalized text sample and a labelled document count for each of the ``languages``."""

    languages: tuple[str, ...]
    samples: tuple[bytes, ...]
    documents: tuple[int, ...]

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Return the bits to encode the language and each phrase's offset in its sample, per language and text."""
        batches = [
            normalize_texts(texts[start:end])
            for start, end in pairwise(
                TextBuffer.of(texts).portions(_PARSE_BATCH_BYTES)
            )
        ]
        phrase_counts = [
            np.concatenate(list(map(parser.count_phrases, batches)))
            for parser in parsers_for(self.samples)
        ]
        bits_per_phrase = np.log2([len(sample) for sample in self.samples])
        prior_bits = np.log2(sum(self.documents) / np.array(self.documents))
        return prior_bits[:, None] + bits_per_phrase[:, None] * np.array(phrase_counts)


def train_language_id_model(
    labelled: DataFrame,
    sample_characters: int = 300_000,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Build a model from document excerpts totalling about ``sample_characters``, split evenly across languages.

    This also bounds the size of the automata, at roughly 300 bytes per character. Rows with a null language or no
    letters are ignored, and sampling depends only on the texts. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` distinct labels.
    """
    df = ColumnAliases(
        labelled, text=text_column, language=language_column
    ).rows.select("language", "text")
    df = df.filter(col("language").isNotNull() & _has_letter())
    doc_counts = dict(df.groupBy("language").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {language_column} has more than {MAX_LANGUAGES} values."
        )

    quota = max(sample_characters // _EXCERPT_CHARACTERS // max(len(doc_counts), 1), 1)
    fractions = [
        (language, oversampling_fraction(quota, count))
        for language, count in doc_counts.items()
    ]
    fractions_df = create_inline_table(
        df.sparkSession, fractions, "language string, share double"
    )
    sampled_df = df.join(broadcast(fractions_df), "language").filter(
        uniform_hash("text") < col("share")
    )
    start = 1 + pmod(
        F.hash("text"), greatest(length("text") - _EXCERPT_CHARACTERS + 1, lit(1))
    )
    excerpt = make_valid_utf8(substring("text", start, lit(_EXCERPT_CHARACTERS)))
    excerpts_df = sampled_df.select("language", excerpt.alias("text")).distinct()
    rank = row_number().over(
        Window.partitionBy("language").orderBy(uniform_hash("text"), "text")
    )

    texts_by_language = defaultdict(list)
    for language, text, _ in sorted(
        excerpts_df.withColumn("place", rank).filter(col("place") <= quota).collect()
    ):
        texts_by_language[language].append(text)
    samples = [
        normalize_texts(pa.array([" ".join(texts)])).data.tobytes()
        for texts in texts_by_language.values()
    ]
    return LanguageModel(
        tuple(texts_by_language),
        tuple(samples),
        tuple(doc_counts[language] for language in texts_by_language),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language that encodes the full text in the fewest bits, and its probability ``score``.

    The bit cost is the phrase count, normalized for the size of the language's sample. Ties are broken by language
    frequency, then by name. Texts that are null or have no letters get ``und`` with a score of 0, as do all texts if
    the model has no languages. Predictions depend only on the text, so duplicate rows get the same result. Empty input
    produces an empty result. Added columns replace existing columns of the same name, and all others pass through.
    No shuffle is required.
    """

    def predict_language(texts: pa.Array) -> pa.Array:
        bits = model.bits(texts)
        languages = pa.array(model.languages).take(bits.argmin(axis=0))
        scores = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
        return pa.StructArray.from_arrays([languages, scores], ["lang_pred", "score"])

    aliases = ColumnAliases(documents, text=text_column)
    prediction = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if model.languages:
        distribute_library(documents.sparkSession)
        model_prediction = arrow_udf(
            predict_language, "lang_pred string, score double"
        )(make_valid_utf8("text"))
        prediction = when(_has_letter(), model_prediction).otherwise(prediction)
    return aliases.restore(
        aliases.rows.select("*", inline(array(prediction))), "lang_pred", "score"
    )
