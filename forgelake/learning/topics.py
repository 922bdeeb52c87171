"""Topic modeling for commit messages, using bag-of-words clustering of whole messages.

Stop words are removed and the rest are stemmed, so `fix`, `fixed` and `fixes` map to one term. All terms are hashed
into the feature vector, with no minimum frequency. Each topic is named after its most distinctive terms.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions.numbers import safe_divide
from forgelake.functions.times import month_of
from forgelake.operators.rows import top_per_key
from forgelake.scratch import materialize

NUM_TOPICS = 12
OTHER_TOPIC = "other"

_NUM_HASH_FEATURES = 1 << 15
_NUM_TOP_TERMS = 5


def _tokenize(message: Column) -> Column:
    """Return the distinct lowercase words in order of first occurrence, excluding stop words."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce(message, F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return F.filter(F.array_distinct(words), lambda word: ~word.isin(stop_words))


def _stem(word: Column) -> Column:
    return F.regexp_replace(word, r"(?<=\p{L}{3})(?:ing|ed|es|e|s)$", "")


def _topic_terms(clustered: DataFrame) -> dict[int, list[str]]:
    """Return each cluster's top terms by contribution to its KL divergence from the corpus, largest cluster first."""
    cluster_sizes = dict(clustered.groupBy("cluster").count().collect())
    cluster_size = F.create_map(
        *(F.lit(value) for pair in cluster_sizes.items() for value in pair)
    )[F.col("cluster")]
    word_counts = (
        clustered.select("cluster", F.explode("words").alias("word"))
        .groupBy("cluster", "word")
        .count()
    )
    stem_counts = word_counts.groupBy(
        "cluster", _stem(F.col("word")).alias("stem")
    ).agg(
        F.sum("count").alias("uses"),
        F.max(F.struct("count", "word"))["word"].alias("word"),
    )
    cluster_freq = F.col("uses") / cluster_size
    corpus_freq = F.sum("uses").over(Window.partitionBy("stem")) / sum(
        cluster_sizes.values()
    )
    scored = stem_counts.withColumn(
        "divergence", cluster_freq * F.log(cluster_freq / corpus_freq)
    )
    top_terms = top_per_key(
        scored,
        ["cluster"],
        [F.desc("divergence"), F.desc("uses"), F.asc("word")],
        _NUM_TOP_TERMS,
    )
    terms = sorted(top_terms.select("position", "cluster", "word").collect())
    return {
        cluster_id: [word for _, cluster, word in terms if cluster == cluster_id]
        for cluster_id in sorted(cluster_sizes, key=cluster_sizes.get)[::-1]
    }


def assign_topics(commits: DataFrame, topics: int = NUM_TOPICS) -> DataFrame:
    """Replace `commit_message` with each commit's `topic` and that topic's `top_terms`.

    `topics` is the maximum number of topics and must be at least 2. Only messages with no tokens get `other`.
    """
    passthrough_cols = commits.drop("commit_message").columns
    messages = materialize(
        commits.select(
            *passthrough_cols, _tokenize(F.col("commit_message")).alias("words")
        )
    )
    has_words = F.size("words") > 0
    fallback_cols = F.lit(OTHER_TOPIC).alias("topic"), F.lit(None).cast("string").alias(
        "top_terms"
    )
    empty_messages = messages.filter(~has_words).select(
        *passthrough_cols, *fallback_cols
    )
    nonempty_messages = messages.filter(has_words)
    if nonempty_messages.isEmpty():
        return empty_messages

    # Count the first word twice, since authors tend to lead with the type of change.
    stemmed = nonempty_messages.withColumn(
        "stems", F.transform(F.array_append("words", F.col("words")[0]), _stem)
    )
    features = materialize(
        HashingTF(
            numFeatures=_NUM_HASH_FEATURES, inputCol="stems", outputCol="features"
        ).transform(stemmed)
    )
    model = KMeans(
        k=topics, distanceMeasure="cosine", maxIter=12, seed=0, predictionCol="cluster"
    ).fit(features)
    clustered = materialize(
        model.transform(features).select(*passthrough_cols, "words", "cluster")
    )

    topics_by_name = {}
    for cluster, terms in _topic_terms(clustered).items():
        candidate_names = [
            *(" ".join(terms[:count]) for count in range(1, len(terms) + 1)),
            f"{terms[0]} {cluster}",
        ]
        topics_by_name[
            next(name for name in candidate_names if name not in topics_by_name)
        ] = cluster, " ".join(terms)
    entries = (
        (cluster, F.struct(F.lit(name), F.lit(terms)))
        for name, (cluster, terms) in topics_by_name.items()
    )
    label = F.create_map(*(F.lit(value) for entry in entries for value in entry))[
        F.col("cluster")
    ]
    return empty_messages.union(
        clustered.withColumn("label", label).select(*passthrough_cols, "label.*")
    )


def monthly_topic_distribution(
    commits: DataFrame, topics: int = NUM_TOPICS
) -> DataFrame:
    """Return each topic's commit count and share per repository and month. Undated commits get a null month."""
    messages = commits.select(
        "repo_name", month_of("commit_date").alias("month_start"), "commit_message"
    )
    counts = (
        assign_topics(messages, topics)
        .groupBy("repo_name", "month_start", "topic", "top_terms")
        .agg(F.count("*").alias("commits"))
    )
    monthly_total = F.sum("commits").over(
        Window.partitionBy("repo_name", "month_start")
    )
    return counts.withColumn("month_share", safe_divide("commits", monthly_total))
