"""Language identification from hashed subword embeddings, with calibrated rejection.

Spark draws a bounded sample of labelled documents per language and extracts excerpts of varying length from random
positions in each. The classifier is trained on 80% of those documents and calibrated on the rest:

- Logits are scaled by a factor that grows with text length, fitted by maximum likelihood. The score is then the
  probability that the prediction is correct, regardless of text length.
- A text is rejected if its score is too low, or if the fraction of its subwords seen in training is far below what
  is typical for the known languages. The latter catches unseen scripts, which softmax alone would assign to a known
  language.
- A text with long quotations in other known languages also scores low, because the evidence cancels out. It is kept
  if its mean per-word confidence is comparable to that of ordinary text.

Prediction makes a single pass over each full text and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.errors import JobPreconditionError
from starmart.functions.sql import array, comma_separated, literal
from starmart.llm.blocks import TextBatch, apply_text_udf, segment_sums, broadcast_model
from starmart.llm.subword_model import (
    BUCKETS,
    SubwordBags,
    SGDTrainer,
    tokenize_words,
    softmax,
    sum_subwords_by_text,
    sum_subwords_by_word,
)
from starmart.operators.rows import with_columns, aggregate_by

UNDETERMINED = "und"

# The model uses one megabyte of memory per language on every worker.
MAX_LANGUAGES = 256

_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"
_LETTER_PATTERN = r"\p{L}"
_EXCERPT_WORDS = (1, 1, 2, 4, 12, 48)
_MAX_CHARS_PER_WORD = 12
_CALIBRATION_INTERVAL = 5

# Minimum word count for computing per-word confidence, and the quantile of such holdout excerpts that it must reach.
_PASSAGE_WORDS = 12
_CONFIDENCE_QUANTILE = 0.02

# Search grid for the logit scale of long texts, and for the subword count at which half of that scale applies.
_LOGIT_SCALES = np.geomspace(0.25, 8, 16)
_HALF_SATURATION_COUNTS = (0, 4, 8, 16, 32, 64, 128, 256)


def _excerpt_expr(words: int, random_expr: str) -> str:
    """Build SQL for up to ``words`` whole words at a random offset in ``text``, or a substring if it has no spaces."""
    max_chars = _MAX_CHARS_PER_WORD * (words + 2)
    substring_expr = f"substring(' ' || text, 1 + int(pmod({random_expr}, greatest(length(text) - {max_chars // 2}, 1))), {max_chars})"
    return f"regexp_extract({substring_expr}, {literal(rf'^(?:\S*\s+)?((?:\S+\s*){{1,{words}}})')})"


def _sample_excerpts(labelled_df: DataFrame, max_documents: int, seed: int) -> pa.Table:
    """Sample up to ``max_documents`` documents and return ``lang``, ``place`` (rank per language) and ``excerpt``.

    Documents are ranked by a hash of their text, so the sample is independent of partitioning and has no duplicates.
    """
    lang_counts = aggregate_by(
        labelled_df, "lang", texts="approx_count_distinct(xxhash64(text))"
    ).take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise JobPreconditionError(
            f"the labels name more than {MAX_LANGUAGES} languages"
        )
    quota = max(max_documents // max(len(lang_counts), 1), 1)
    # Only the documents with the lowest hashes can be sampled, so filter out the rest before excerpting and shuffling.
    thresholds = comma_separated(
        f"{literal(lang)}, {literal(4 * quota / num_texts)}"
        for lang, num_texts in lang_counts
    )
    hashed_df = with_columns(
        labelled_df,
        draw=f"shiftrightunsigned(xxhash64({seed}, text), 11) / {float(1 << 53)}",
    )
    candidates_df = hashed_df.filter(
        f"draw < map({thresholds})[lang]" if lang_counts else "false"
    ).filter(F.col("text").rlike(_LETTER_PATTERN))
    excerpt_exprs = (
        _excerpt_expr(words, f"xxhash64(draw, {i})")
        for i, words in enumerate(_EXCERPT_WORDS)
    )
    distinct_df = candidates_df.selectExpr(
        "lang", "draw", f"{array(excerpt_exprs)} AS excerpts"
    ).distinct()
    ranked_df = with_columns(
        distinct_df, place="row_number() OVER (PARTITION BY lang ORDER BY draw)"
    ).filter(f"place <= {quota}")
    excerpts_df = ranked_df.selectExpr("lang", "place", "explode(excerpts) AS excerpt")
    table = excerpts_df.filter(F.col("excerpt").rlike(_LETTER_PATTERN)).toArrow()
    return table.sort_by([(column, "ascending") for column in table.column_names])


@dataclass(frozen=True)
class _SubwordStats:
    """Per-text subword statistics: mean logits, subword count, and the fraction of subwords seen in training."""

    logits: np.ndarray
    subwords: np.ndarray
    familiar: np.ndarray

    @classmethod
    def of(cls, table: np.ndarray, texts: TextBatch) -> _SubwordStats:
        return cls.from_sums(sum_subwords_by_text(table, tokenize_words(texts)))

    @classmethod
    def from_sums(cls, sums: np.ndarray) -> _SubwordStats:
        subword_counts = np.maximum(sums[:, -1:], 1)
        return cls(
            sums[:, :-2] / subword_counts,
            subword_counts,
            sums[:, -2] / subword_counts[:, 0],
        )

    def probabilities(self, scale: float, half_saturation: float) -> np.ndarray:
        return softmax(
            self.logits * scale * self.subwords / (self.subwords + half_saturation)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier over hashed subwords.

    ``table`` has one row per hash bucket: a logit per language, a seen-in-training flag, and a constant 1.
    """

    languages: list[str]
    table: np.ndarray
    scale: float = 1.0
    half_point: float = 0.0
    min_familiar: float = 0.0
    min_word_certainty: float = 1.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_documents: int = 8000,
        trainer: SGDTrainer = SGDTrainer(),
        seed: int = 0,
    ) -> LanguageModel:
        """Train on ``text`` and ``lang`` from at most ``max_documents`` rows, split evenly across languages.

        Rows with a null language or no letters are ignored. Each document contributes fewer than 1000 characters,
        so the sample size is independent of the corpus.
        """
        sample = _sample_excerpts(
            docs.select("text", "lang").filter("lang IS NOT NULL"), max_documents, seed
        )
        if not len(sample):
            return cls([], np.zeros((0, 0)))
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        is_holdout = sample["place"].to_numpy() % _CALIBRATION_INTERVAL == 0
        bags = SubwordBags.of(TextBatch.of(sample["excerpt"].filter(~is_holdout)))
        logits = trainer.fit(bags, labels[~is_holdout], len(languages), seed)
        seen = np.bincount(bags.buckets, minlength=BUCKETS) > 0
        table = np.column_stack([logits, seen, np.ones(BUCKETS)]).astype(np.float32)
        model = cls(languages.tolist(), table)
        if not is_holdout.any():
            return model
        return model._calibrated(
            TextBatch.of(sample["excerpt"].filter(is_holdout)), labels[is_holdout]
        )

    def _calibrated(self, texts: TextBatch, labels: np.ndarray) -> LanguageModel:
        """Return a copy of the model with logit scaling and rejection thresholds fitted on holdout texts."""
        stats = _SubwordStats.of(self.table, texts)

        def log_loss(params: tuple[float, float]) -> float:
            label_probabilities = stats.probabilities(*params)[
                np.arange(len(labels)), labels
            ]
            return -np.log(label_probabilities + 1e-9).mean()

        scale, half_saturation = min(
            product(_LOGIT_SCALES, _HALF_SATURATION_COUNTS), key=log_loss
        )
        model = replace(
            self,
            scale=scale,
            half_point=half_saturation,
            min_familiar=np.median(stats.familiar) / 2,
        )
        confidence = model._word_certainty(texts)
        if not confidence.any():
            return model
        return replace(
            model,
            min_word_certainty=np.quantile(
                confidence[confidence > 0], _CONFIDENCE_QUANTILE
            ),
        )

    def predict(self, text: Column | str, min_score: float = 0.5) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``rejected``. Ties go to the language that sorts first.

        A text that is null or has no letters gets ``und`` with score 0 and is rejected. A model fitted on no data
        also returns ``und`` for all other texts, but does not reject them.
        """
        text = F.col(text) if isinstance(text, str) else text
        has_letter = F.coalesce(text.rlike(_LETTER_PATTERN), F.lit(False))
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"),
            F.lit(0.0).alias("score"),
            (~has_letter).alias("rejected"),
        )
        if not self.languages:
            return undetermined
        model_broadcast = broadcast_model(self)
        prediction = apply_text_udf(
            text,
            lambda texts: model_broadcast.value._judge(texts, min_score),
            _PREDICTION_SCHEMA,
        )
        return F.when(has_letter, prediction).otherwise(undetermined)

    def _judge(self, texts: TextBatch, min_score: float) -> pa.Array:
        stats = _SubwordStats.of(self.table, texts)
        probabilities = stats.probabilities(self.scale, self.half_point)
        scores = probabilities.max(axis=1).round(6)
        rejected = stats.familiar < self.min_familiar
        is_low_score = scores < min_score
        if is_low_score.any():
            rejected[is_low_score] |= self._word_certainty(
                texts.take(is_low_score)
            ) < max(self.min_word_certainty, min_score)
        predictions = pa.array(self.languages).take(probabilities.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, scores, rejected], ["lang_pred", "score", "rejected"]
        )

    def _word_certainty(self, texts: TextBatch) -> np.ndarray:
        """Return each text's mean per-word confidence, scoring words independently, or 0 if it has too few words."""
        words = tokenize_words(texts)
        stats = _SubwordStats.from_sums(sum_subwords_by_word(self.table, words))
        scores = stats.probabilities(self.scale, self.half_point).max(axis=1)
        totals = segment_sums(scores[words.codes], words.bounds, np.float64)
        return np.divide(
            totals,
            words.counts,
            out=np.zeros(len(texts)),
            where=words.counts >= _PASSAGE_WORDS,
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and the :meth:`LanguageModel.predict` fields per row, including null ids and duplicates."""
    return docs.select(
        "doc_id", model.predict("text", min_score).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter out the rows of ``docs`` that the model rejects, keeping all columns."""
    return docs.filter(~model.predict("text", min_score).rejected)
