"""License notice detection with a trained paragraph classifier, using only Spark built-in functions.

A logistic regression over sparse word n-grams assigns each paragraph a license family or ``unknown``,
with probabilities calibrated on held-out examples. A prediction is confirmed if the paragraph also contains
most of one of that family's templates. The scan joins each paragraph's n-grams to the broadcast
vocabulary, so only the matching feature indices are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    desc,
    element_at,
    exp,
    explode,
    explode_outer,
    get,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from millrace.llm import license_notices
from millrace.llm.columns import document_key
from millrace.llm.license_notices import UNKNOWN
from millrace.operators.joins import join_on
from millrace.scratch import materialize
from millrace.sources.inline import create_dataframe

MAX_EXAMPLES = 20_000
MAX_NGRAMS = 20_000
MIN_TEMPLATE_SHARE = 0.7

_LABELED_SCHEMA = "family string, text string"
# A paragraph ends at a line break after a sentence, or at a line without words. Other line breaks only wrap it.
_PARAGRAPH_END_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|[^\p{L}\p{N}\n]*\n)"
# Stop words are used as features only in bigrams with a non-stop word.
_STOP_WORDS = "a an and are as at be by for from in is it of on or that the this to was with".split()
_REG_PARAM = 1e-4
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0, 2.8)
_UNKNOWN_LOGIT_OFFSETS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0, 3.0)


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated classifier. ``families`` starts with ``unknown``; biases and weights follow its order.

    ``ngrams`` maps each ``ngram`` to its ``feature`` index and ``weights``. ``templates`` maps each
    ``family`` to a list of ``templates``, each stored as its feature indices and n-gram count.
    """

    families: list[str]
    biases: list[float]
    ngrams: DataFrame
    templates: DataFrame


def _with_ngrams(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``ngrams``, its lowercase word unigrams and bigrams."""
    normalized_text = replace(lower("text"), lit("licenc"), lit("licens"))
    df = df.withColumn(
        "words", regexp_extract_all(normalized_text, lit(r"[\p{L}\p{N}]+"), 0)
    )
    next_words = F.slice("words", 2, size("words"))
    bigrams = transform(
        next_words, lambda word, i: concat_ws(" ", get("words", i), word)
    )
    return df.withColumn("ngrams", concat("words", bigrams)).drop("text", "words")


def _sum_of_exponentials(logits: Column) -> Column:
    return aggregate(logits, lit(0.0), lambda acc, logit: acc + exp(logit))


def _calibrate(held_out: DataFrame) -> tuple[float, float]:
    """Grid-search the temperature and ``unknown`` logit offset that minimize log loss on held-out examples."""
    grid = held_out.withColumn("temperature", explode(lit(list(_TEMPERATURES))))
    grid = grid.withColumn("shift", explode(lit(list(_UNKNOWN_LOGIT_OFFSETS))))
    adjusted = transform(
        "logits",
        lambda z, i: z / col("temperature") + (i == 0).cast("int") * col("shift"),
    )
    loss = log(_sum_of_exponentials(adjusted)) - get(adjusted, col("label"))
    losses = grid.groupBy("temperature", "shift").agg(
        F.round(avg(loss), 9).alias("loss")
    )
    best = losses.orderBy("loss", "temperature", "shift").first()
    return (best.temperature, best.shift) if best else (1.0, 0.0)


def _index_templates(templates: DataFrame, ngrams: DataFrame) -> DataFrame:
    terms = _with_ngrams(
        templates.select("family", "text", col("text").alias("wording")).distinct()
    )
    terms = terms.select(
        "family", "wording", explode(array_distinct("ngrams")).alias("ngram")
    )
    terms = terms.filter(_has_non_stop_word(col("ngram"))).join(
        broadcast(ngrams), "ngram", "left"
    )
    template = struct(
        collect_list("feature").alias("features"), count("*").alias("n_ngrams")
    )
    indexed = terms.groupBy("family", "wording").agg(template.alias("template"))
    return materialize(
        indexed.groupBy("family").agg(collect_list("template").alias("templates")),
        "templates",
    )


def _has_non_stop_word(ngram: Column) -> Column:
    return size(array_except(split(ngram, " "), lit(_STOP_WORDS))) > 0


def train(
    examples: DataFrame,
    templates: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_ngrams: int = MAX_NGRAMS,
) -> LicenseModel:
    """Fit on at most ``max_examples`` distinct paragraphs and their ``max_ngrams`` most frequent n-grams.

    Both DataFrames have ``family`` and ``text``; rows with a null in either are ignored. The examples must
    include the family ``unknown`` and at least one other. A fifth of them is held out for calibration.
    """
    spark = examples.sparkSession
    sample = (
        examples.select("family", "text")
        .dropna()
        .distinct()
        .orderBy(xxhash64("text"), "family")
    )
    sample = sample.limit(max_examples).collect()
    families = sorted(
        {row.family for i, row in enumerate(sample) if i % 5},
        key=lambda name: (name != UNKNOWN, name),
    )
    if len(families) < 2 or families[0] != UNKNOWN:
        raise ValueError(
            f"the examples need the family {UNKNOWN} and at least one other"
        )
    rows = [
        (i % 5 == 0, families.index(family), text)
        for i, (family, text) in enumerate(sample)
        if family in families
    ]
    # Use a new session: a fitted model serializes its session into tasks, which fails if it has used an Observation.
    labeled = _with_ngrams(
        create_dataframe(
            spark.newSession(), rows, "held_out boolean, label int, text string"
        )
    )
    training = labeled.filter("NOT held_out").coalesce(1)
    held_out = labeled.filter("held_out")

    by_ngram = (
        training.select(explode("ngrams").alias("ngram"))
        .filter(_has_non_stop_word(col("ngram")))
        .groupBy("ngram")
    )
    vocabulary = [
        row.ngram
        for row in by_ngram.count()
        .orderBy(desc("count"), "ngram")
        .limit(max_ngrams)
        .collect()
    ]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=_REG_PARAM, standardization=False, maxIter=40
    )
    lr_model = estimator.fit(vectorizer.transform(training))
    scored = lr_model.transform(vectorizer.transform(held_out))
    temperature, shift = _calibrate(
        scored.select("label", vector_to_array(col("rawPrediction")).alias("logits"))
    )

    biases = (lr_model.interceptVector.toArray() / temperature).tolist()
    biases[0] += shift
    weights = (lr_model.coefficientMatrix.toArray().T / temperature).tolist()
    ngram_rows = list(zip(vocabulary, range(len(vocabulary)), weights))
    ngrams = create_dataframe(
        spark, ngram_rows, "ngram string, feature int, weights array<double>"
    )
    return LicenseModel(
        families,
        biases,
        ngrams,
        _index_templates(templates.dropna(subset=["family", "text"]), ngrams),
    )


def train_default_model(spark: SparkSession) -> LicenseModel:
    """Train on the built-in open license, public domain and proprietary notices (see ``license_notices``)."""
    examples = create_dataframe(
        spark, license_notices.generate_training_paragraphs(), _LABELED_SCHEMA
    )
    return train(
        examples, create_dataframe(spark, license_notices.templates(), _LABELED_SCHEMA)
    )


def _detect_notices(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """Return the paragraphs classified as a known license family.

    Paragraphs with no in-vocabulary n-grams count as ``unknown`` and are dropped before the shuffle.
    """
    exploded = posexplode(split("text", _PARAGRAPH_END_PATTERN)).alias(
        "paragraph", "text"
    )
    paragraphs = documents.select("doc_id", document_key().alias("key"), "text").select(
        "doc_id", "key", exploded
    )
    key_cols = ["doc_id", "key", "paragraph"]
    matches = _with_ngrams(paragraphs).select(
        *key_cols, explode_outer("ngrams").alias("ngram")
    )
    matches = matches.join(broadcast(model.ngrams.drop("weights")), "ngram")
    matches = matches.groupBy(*key_cols).agg(
        sort_array(collect_set("feature")).alias("features")
    )

    weighted = matches.select(*key_cols, explode("features").alias("feature")).join(
        broadcast(model.ngrams), "feature"
    )
    logits = array(
        *(F.sum(col("weights")[i]) + bias for i, bias in enumerate(model.biases))
    )
    scored = weighted.groupBy(*key_cols).agg(
        logits.alias("logits"), collect_list("feature").alias("features")
    )
    max_logit = array_max("logits")
    predictions = scored.withColumns(
        {
            "family": element_at(
                lit(model.families), array_position("logits", max_logit).cast("int")
            ),
            "probability": F.round(
                1
                / _sum_of_exponentials(
                    transform("logits", lambda logit: logit - max_logit)
                ),
                6,
            ),
        }
    )
    with_templates = join_on(
        predictions.filter(col("family") != UNKNOWN),
        model.templates,
        ["family"],
        "left",
        "small",
    )
    shares = transform(
        "templates",
        lambda t: size(array_intersect(t["features"], "features")) / t["n_ngrams"],
    )
    return with_templates.withColumn(
        "template_share", coalesce(array_max(shares), lit(0.0))
    )


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel,
    min_template_share: float = MIN_TEMPLATE_SHARE,
) -> DataFrame:
    """Classify every paragraph and return each document's ``doc_id``, ``licenses`` and ``notices``.

    A notice is a paragraph not classified as ``unknown``. It has a zero-based ``paragraph`` index, a ``family``,
    a ``probability`` and a ``template_share``, the highest n-gram coverage of any of the family's templates.
    It is ``confirmed`` if that share is at least ``min_template_share``. ``licenses`` is the sorted list of
    confirmed families. A paragraph has at most one family.

    Null and empty texts yield empty lists. Rows are deduplicated by id and text, and a null id is treated
    like any other id.
    """
    confirmed = (col("template_share") >= min_template_share).alias("confirmed")
    notice = struct(
        "paragraph", "family", "probability", "template_share", confirmed
    ).alias("notice")
    document_keys = documents.select("doc_id", document_key().alias("key"))
    combined = document_keys.unionByName(
        _detect_notices(documents, model).select("doc_id", "key", notice),
        allowMissingColumns=True,
    )
    licenses = collect_set(when(col("notice.confirmed"), col("notice.family")))
    per_document = combined.groupBy("doc_id", "key").agg(
        sort_array(licenses).alias("licenses"),
        sort_array(collect_list("notice")).alias("notices"),
    )
    return per_document.drop("key")
