"""Model jobs: word vectors, document features, per-aspect classifiers and their metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from otzyv.operators import evaluation, features, labels, models, neighbours, skip_gram, tokens
from otzyv.plans import inputs
from otzyv.plans.dictionary_jobs import build_frequency_dictionary
from otzyv.plans.ingest_jobs import store_line_tables
from otzyv.plans.spelling_jobs import normalize_reviews
from otzyv.plans.storage import run_folder, store, write_table


def _store_vectors(token_docs: DataFrame, out: str) -> DataFrame:
    """Fit word vectors on stored documents; the vectors as stored under ``out``."""
    return skip_gram.fit_word_vectors(token_docs, path=f"{out}/vectors")


def _mean_vectors(token_docs: DataFrame, vectors: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Mean fitted vector of every document, with its columns ``carry``.

    Vectors are fitted in single precision, so they lose nothing when they travel in it.
    """
    single = vectors.select("word", F.col("vector").cast("array<float>").alias("vector"))
    return features.mean_token_vectors(token_docs, single, skip_gram.VECTOR_SIZE, carry=carry)


def fit_word_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit 50-dimensional skip-gram vectors on the classifier tokens and store them."""
    docs = store(inputs.classifier_tokens(spark, data_dir).select("line_id", "tokens"))
    return _store_vectors(docs, out_dir or run_folder(spark, "word_vectors"))


def word_neighbours(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every fitted word vector with the ten words nearest to it."""
    return neighbours.nearest_words(fit_word_vectors(spark, data_dir, out_dir))


def embed_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean fitted word vector of every document."""
    docs = store(inputs.classifier_tokens(spark, data_dir).select("line_id", "tokens"))
    vectors = _store_vectors(docs, out_dir or run_folder(spark, "review_vectors"))
    return _mean_vectors(docs, vectors)


def stand_in_vectors(dictionary: DataFrame) -> DataFrame:
    """Fixed two-dimensional word vectors from the dictionary: [length, frequency]."""
    return dictionary.select(
        "word", F.array(F.length("word").cast("double"), F.col("freq")).alias("vector")
    )


def embed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stand-in vector per document (tokens outside the dictionary add zero)."""
    docs = store(inputs.classifier_tokens(spark, data_dir).select("line_id", "tokens"))
    vectors = stand_in_vectors(inputs.spelling_dictionary(spark, data_dir))
    return features.mean_token_vectors(docs, vectors, dim=2)


def _examples(stored: DataFrame) -> DataFrame:
    """Labels of stored documents (line_id, labels, features) as examples with their side of the split.

    The table has one row per document; aspects are unpivoted on reading.
    """
    return labels.split_train_test(labels.aspect_examples(stored, carry=["features"]))


def _stand_in_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    aligned = labels.align_reviews_labels(inputs.documents(spark, data_dir), inputs.labels(spark, data_dir))
    return _examples(store(aligned.select("line_id", "labels").join(embed_documents(spark, data_dir), "line_id")))


def fit_aspect_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One logistic regression per aspect on stand-in features; stored as a model table."""
    out = out_dir or run_folder(spark, "aspect_models")
    examples = _stand_in_examples(spark, data_dir)
    fitted = models.fit_aspect_models(examples.where(F.col("side") == "train"))
    return write_table(fitted, f"{out}/models")


def stand_in_models(examples: DataFrame) -> DataFrame:
    """Fixed models: the aspect at position i has coefficients [1, -(i + 1) / 100]."""
    aspects = examples.select("aspect_id", "aspect").distinct()
    return aspects.select(
        "aspect",
        F.array(F.lit(1.0), -(F.col("aspect_id") + 1) / 100.0).alias("coefficients"),
        F.lit(0.0).alias("intercept"),
    )


def predict_aspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test-side example with its aspect's stand-in linear model."""
    examples = _stand_in_examples(spark, data_dir)
    test = examples.where(F.col("side") == "test")
    fixed = F.broadcast(stand_in_models(examples))  # one row per aspect
    joined = test.join(fixed, "aspect", "inner")
    margin = models.dot(F.col("features"), F.col("coefficients")) + F.col("intercept")
    probability = 1.0 / (1.0 + F.exp(-margin))
    return joined.select(
        "line_id",
        "aspect",
        probability.alias("probability"),
        F.when(probability > 0.5, 1.0).otherwise(0.0).alias("score"),
        "label",
    )


def _fit_classifier(
    spark: SparkSession, data_dir: str, docs: DataFrame, out: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Features of ``docs``, their labelled examples with features and side, and the models of the training side."""
    found = inputs.labels(spark, data_dir).select("batch", "doc_no", "labels")
    texts = docs.join(found, ["batch", "doc_no"], "left").select("line_id", "text", "labels")
    token_docs = store(tokens.prepare_tokens(texts, inputs.lexicon(spark, data_dir)))
    feats = store(_mean_vectors(token_docs, _store_vectors(token_docs, out), ["labels"]))
    examples = _examples(feats.where("line_id is not null and labels is not null"))
    return feats, examples, models.fit_aspect_models(examples.where(F.col("side") == "train"))


def classify(
    spark: SparkSession,
    data_dir: str,
    docs: DataFrame,
    score: str = "score",
    out_dir: str | None = None,
) -> DataFrame:
    """The classifier chain over ``docs`` (line_id, batch, doc_no, text).

    Tokens are cleaned and lemmatised, vectors fitted on all documents, each
    aspect's model fitted on its training side and the test side scored by
    ``score`` ('score' for the hard prediction, 'probability' otherwise).
    Per-threshold metrics and curve areas are written under ``out_dir``.
    """
    out = out_dir or run_folder(spark, "classifier")
    _, examples, fitted = _fit_classifier(spark, data_dir, docs, out)
    return _evaluate(examples, fitted, score, out)


def _evaluate(examples: DataFrame, fitted: DataFrame, score: str, out: str) -> DataFrame:
    """Write the metrics of the test side under ``out``; counts and curve areas per aspect."""
    predictions = models.predict_aspects(examples.where(F.col("side") == "test"), fitted)
    scored = predictions.select("aspect", F.col(score).alias("score"), "label")
    confusion = store(evaluation.confusion_by_threshold(scored))
    write_table(evaluation.evaluation_report(confusion), f"{out}/report")
    areas = write_table(evaluation.curve_areas(confusion), f"{out}/areas")
    counts = examples.groupBy("aspect").agg(
        F.count(F.when(F.col("side") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("side") == "test", 1)).alias("n_test"),
        F.count(F.when((F.col("side") == "test") & (F.col("label") == 1.0), 1)).alias("test_pos"),
    )
    return counts.join(areas, "aspect", "left").select(
        "aspect", "n_train", "n_test", "test_pos", "auprc", "auroc"
    )


def classify_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-aspect classifiers on word-vector features, scored by hard predictions."""
    return classify(spark, data_dir, inputs.documents(spark, data_dir), "score", out_dir)


def score_aspect_probabilities(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """As classify_reviews, with model probabilities as the scores."""
    result = classify(spark, data_dir, inputs.documents(spark, data_dir), "probability", out_dir)
    return result.select("aspect", "n_test", "test_pos", "auprc", "auroc")


def clean_then_classify(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The classifier chain over the spell-corrected corpus instead of the raw text."""
    out = out_dir or run_folder(spark, "clean_then_classify")
    corpus = normalize_reviews(spark, data_dir, f"{out}/normalized")
    return classify(spark, data_dir, corpus, "score", f"{out}/classifier")


def score_new_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the documents that have no labels yet with a stored classifier.

    Word vectors and one model per aspect are fitted on the labelled documents
    and stored; all other documents are then scored from the stored tables.
    """
    out = out_dir or run_folder(spark, "new_review_scores")
    return _score_unlabelled(*_tokens_and_labels(spark, data_dir), out)


def _tokens_and_labels(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Classifier tokens of every document, with shop and time, and the matched label vectors."""
    docs = inputs.documents(spark, data_dir)
    texts = docs.select("line_id", "shop_id", "posted_at", "text")
    token_docs = store(tokens.prepare_tokens(texts, inputs.lexicon(spark, data_dir)))
    return token_docs, store(labels.align_reviews_labels(docs, inputs.labels(spark, data_dir)))


def _score_unlabelled(token_docs: DataFrame, aligned: DataFrame, out: str) -> DataFrame:
    vectors, fitted = store_classifier(token_docs, aligned, out)
    scores = score_documents(token_docs.join(aligned, "line_id", "left_anti"), vectors, fitted)
    return write_table(scores, f"{out}/scores")


def track_shop_aspects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per shop, month and aspect: positive reviews by label or, for reviews without labels, by prediction."""
    out = out_dir or run_folder(spark, "shop_aspects")
    token_docs, aligned = _tokens_and_labels(spark, data_dir)
    predicted = _score_unlabelled(token_docs, aligned, out)
    reviews = token_docs.where(F.col("posted_at").isNotNull() & (F.size("tokens") > 0))
    report = evaluation.monthly_aspects(reviews, labels.aspect_examples(aligned), predicted)
    return write_table(report, f"{out}/report")


def store_classifier(token_docs: DataFrame, aligned: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Fit word vectors and aspect models on the labelled documents; both tables as stored under ``out``."""
    labelled = store(token_docs.select("line_id", "tokens").join(aligned.select("line_id", "labels"), "line_id"))
    vectors = _store_vectors(labelled, out)
    train = _examples(store(_mean_vectors(labelled, vectors, ["labels"]))).where(F.col("side") == "train")
    fitted = models.fit_aspect_models(train)
    return vectors, write_table(fitted, f"{out}/models")


def score_documents(token_docs: DataFrame, vectors: DataFrame, fitted: DataFrame) -> DataFrame:
    """Probability and 0/1 prediction of every stored aspect model for every document."""
    feats = _mean_vectors(token_docs, vectors)
    aspects = F.array(*(F.lit(row["aspect"]) for row in fitted.select("aspect").collect()))  # a handful
    examples = feats.select("*", F.explode(aspects).alias("aspect"), F.lit(None).cast("double").alias("label"))
    scored = models.predict_aspects(examples, fitted)
    return scored.select("line_id", "aspect", "probability", F.col("score").alias("prediction"))


def choose_thresholds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The probability per aspect from which a review counts as positive, with its worth on held-out reviews.

    Each threshold gives the training examples their highest F1. It is stored beside the aspect's model.
    """
    out = out_dir or run_folder(spark, "thresholds")
    _, examples, fitted = _fit_classifier(spark, data_dir, inputs.documents(spark, data_dir), out)
    sides = examples.select("line_id", "side").distinct()
    scored = store(models.predict_aspects(examples.where(F.col("label").isin(0.0, 1.0)), fitted).join(sides, "line_id"))
    report = write_table(evaluation.best_thresholds(scored), f"{out}/thresholds")
    write_table(fitted.join(report.select("aspect", "threshold"), "aspect"), f"{out}/models")
    return report


def explain_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every prediction for a document without labels, with how much each of its words adds to it."""
    out = out_dir or run_folder(spark, "explanations")
    token_docs, aligned = _tokens_and_labels(spark, data_dir)
    vectors, fitted = store_classifier(token_docs, aligned, out)
    new = token_docs.join(aligned, "line_id", "left_anti")
    return write_table(models.explain_scores(new, vectors, fitted), f"{out}/explanations")


def backtest_aspect_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per month of export and aspect: how well models judge the reviews when trained on labels known before.

    Word vectors are fitted once, on all documents.
    """
    out = out_dir or run_folder(spark, "backtest")
    docs = inputs.documents(spark, data_dir)
    token_docs = store(tokens.prepare_tokens(docs.select("line_id", "text"), inputs.lexicon(spark, data_dir)))
    feats = _mean_vectors(token_docs, _store_vectors(token_docs, out))
    aligned = docs.select("line_id", "batch", "doc_no", "exported_at").join(
        inputs.labels(spark, data_dir, ["loaded_at"]), ["batch", "doc_no"]
    )
    stored = store(aligned.join(feats, "line_id"))
    examples = labels.aspect_examples(stored, carry=["exported_at", "loaded_at", "features"])
    return write_table(evaluation.monthly_backtest(examples, models.fit_aspect_models, models.predict_aspects), f"{out}/report")


def run_from_text_files(
    spark: SparkSession, root: str, lexicon: DataFrame, out_dir: str | None = None, escaped: bool = False
) -> DataFrame:
    """The whole chain from the text files below ``root``: file, doc_no, text, labels, predicted.

    Frequency lists make the dictionary that corrects the reviews, and the corrected
    reviews train the aspect models. Documents without valid labels have null labels;
    ``predicted`` lists the aspects with a probability above 0.5. The dictionary, the corpus
    and the models' metrics are written under ``out_dir``.
    """
    out = out_dir or run_folder(spark, "text_programs")
    tables = store_line_tables(
        spark, root, lexicon, f"{out}/tables", escaped, ["review_lines", "label_lines", "freq_lines"]
    )
    dictionary = build_frequency_dictionary(spark, tables, f"{out}/dictionary").select("word", "freq")
    corpus = normalize_reviews(spark, tables, f"{out}/normalized", dictionary)
    feats, examples, fitted = _fit_classifier(spark, tables, corpus, f"{out}/classifier")
    _evaluate(examples, fitted, "score", f"{out}/classifier")
    order = {name: place for place, name in enumerate(labels.ASPECTS)}
    rows = sorted(fitted.collect(), key=lambda row: (order.get(row["aspect"], len(order)), len(row["aspect"]), row["aspect"]))
    positive = [
        F.when(models.dot(F.col("features"), F.array(*map(F.lit, row["coefficients"]))) > 0, F.lit(row["aspect"])) for row in rows
    ]
    predicted = F.array_compact(F.array(*positive, F.lit(None).cast("string"))).alias("predicted")
    found = inputs.labels(spark, tables).select("batch", "doc_no", "labels")
    return corpus.join(feats.select("line_id", predicted), "line_id").join(found, ["batch", "doc_no"], "left").select(
        F.col("batch").alias("file"), "doc_no", "text", "labels", "predicted"
    )
