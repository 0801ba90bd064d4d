"""Text features and topic clusters over triple texts.

Features are kept in table form, ``(row key, term, weight)``: sparse by
construction, with no vocabulary held on the driver.  Term frequencies are
counted per row, document frequencies by a keyed aggregate, and the unit-length
scaling by a window partitioned by the row key.  The k-means fit (``kmeans``) works on
the same tables.

Equal rows can be given once: ``copies`` then names the key column that tells how many
rows each one stands for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.functions.ordering import with_positions
from lexigraph.functions.spreading import spread
from lexigraph.operators.kmeans import kmeans
from lexigraph.session import cut_lineage

# Terms: runs of two or more Unicode letters, Unicode numbers or '_'.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def terms_expr(text: str = "relations"):
    """Array of the terms of ``text``, lowercased, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(F.col(text)), F.lit(TERM_PATTERN), 0)


def term_counts(rows: DataFrame, keys: list[str], text: str = "relations") -> DataFrame:
    """One row per (row, term) with ``tf``; rows with no terms give nothing."""
    exploded = rows.select(*keys, F.explode(terms_expr(text)).alias("term"))
    return exploded.groupBy(*keys, "term").agg(F.count(F.lit(1)).cast("int").alias("tf"))


def term_vocabulary(counts: DataFrame) -> DataFrame:
    """Distinct terms numbered from 0 in code point order, without gaps."""
    terms = counts.select("term").distinct()
    numbered = with_positions(terms, [F.col("term")], name="term_id", start=0)
    return numbered.select(F.col("term_id").cast("int").alias("term_id"), "term")


def row_count(copies: str | None = None):
    """The number of rows, as an aggregate."""
    return F.coalesce(F.sum(copies), F.lit(0)) if copies else F.count(F.lit(1))


def idf_table(counts: DataFrame, n_rows, copies: str | None = None) -> DataFrame:
    """Smoothed inverse document frequency per term: ln((1+n)/(1+df)) + 1."""
    df = counts.groupBy("term").agg(row_count(copies).alias("df"))
    return df.select(
        "term", "df", (F.log((F.lit(1.0) + n_rows) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf")
    )


def tfidf_from_counts(counts: DataFrame, keys: list[str], idf: DataFrame) -> DataFrame:
    """Scale tf by idf and each row to unit Euclidean length.

    Terms absent from ``idf`` are ignored (they weigh nothing).
    """
    counts, idf = spread(counts, idf.select("term", "idf"), ["term"], keys)
    raw = counts.join(idf, ["term", "salt"]).select(
        *keys, "term", (F.col("tf") * F.col("idf")).alias("raw")
    )
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(*keys)))
    return raw.select(*keys, "term", (F.col("raw") / norm).alias("weight"))


def tfidf_weights(rows: DataFrame, keys: list[str], text: str = "relations", copies: str | None = None) -> DataFrame:
    """Smoothed TF-IDF of each row, scaled to unit length.

    ``n`` counts every row, including rows with no terms, which stay zero
    vectors and give no output.
    """
    counts = term_counts(rows, keys, text)
    n_rows = rows.select(row_count(copies)).scalar()
    return tfidf_from_counts(counts, keys, idf_table(counts, n_rows, copies))


def mean_centroids(weights: DataFrame, rows: DataFrame, keys: list[str], group: str, copies: str | None = None) -> DataFrame:
    """Mean vector of each group of rows (zero vectors included in the mean).

    ``group`` is a column of ``rows``; the result is ``(cluster_id, term,
    weight)`` with one centroid per group that has rows.
    """
    sizes = rows.groupBy(F.col(group).alias("cluster_id")).agg(row_count(copies).alias("n"))
    tagged = weights.join(rows.select(*keys, F.col(group).alias("cluster_id")), keys)
    sums = tagged.groupBy("cluster_id", "term").agg(F.sum(F.col("weight") * (F.col(copies) if copies else 1)).alias("s"))
    return sums.join(sizes, "cluster_id").select(
        F.col("cluster_id").cast("int").alias("cluster_id"), "term", (F.col("s") / F.col("n")).alias("weight")
    )


def assign_nearest(weights: DataFrame, rows: DataFrame, keys: list[str], centroids: DataFrame, decimals: int = 9) -> DataFrame:
    """Give every row the centroid at least Euclidean distance.

    Squared distance is ``|x|^2 - 2 x.c + |c|^2``; dot products come from a
    join on ``term``, and a centroid sharing no term with the row has dot 0.
    Distances are rounded to ``decimals`` places and ties go to the smaller
    cluster id.  Only the k centroid norms reach the driver; the centroid
    weights (k times the vocabulary) are joined, and adaptive execution
    broadcasts them when they turn out small.
    """
    norms = centroids.groupBy("cluster_id").agg(F.sum(F.col("weight") * F.col("weight")).alias("c2"))
    norm_rows = norms.orderBy("cluster_id").collect()
    if not norm_rows:
        raise ValueError("no centroids")
    all_centroids = F.array(
        *[F.struct(F.lit(int(r["cluster_id"])).alias("cid"), F.lit(float(r["c2"])).alias("c2")) for r in norm_rows]
    )
    dots = (
        weights.join(centroids.withColumnRenamed("weight", "cw"), "term")
        .groupBy(*keys, "cluster_id")
        .agg(F.sum(F.col("weight") * F.col("cw")).alias("dot"))
    )
    x2 = weights.groupBy(*keys).agg(F.sum(F.col("weight") * F.col("weight")).alias("x2"))
    per_row = dots.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("cluster_id", "dot"))).alias("dots"))
    base = rows.join(x2, keys, "left").join(per_row, keys, "left")
    scored = F.transform(
        all_centroids,
        lambda c: F.struct(
            F.round(
                F.coalesce(F.col("x2"), F.lit(0.0))
                - F.lit(2.0) * F.coalesce(F.element_at(F.col("dots"), c["cid"]), F.lit(0.0))
                + c["c2"],
                decimals,
            ).alias("d"),
            c["cid"].alias("cid"),
        ),
    )
    return base.withColumn("cluster_id", F.array_min(scored)["cid"].cast("int")).drop("x2", "dots")


def top_terms(centroids: DataFrame, n: int = 1, decimals: int = 9) -> DataFrame:
    """The ``n`` heaviest terms of each centroid after rounding; ties to the
    greater term in code point order."""
    rounded = centroids.withColumn("weight", F.round("weight", decimals))
    w = Window.partitionBy("cluster_id").orderBy(F.desc("weight"), F.desc("term"))
    ranked = rounded.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= n).select("cluster_id", "rank", "term", "weight")


def cluster_report(assignments: DataFrame, keys=("fetch_id", "line_no")) -> DataFrame:
    """Assignments in report order (cluster id, text, then the row key),
    numbered from 1."""
    order = [F.col("cluster_id"), F.col("relations")] + [F.col(k) for k in keys]
    ranked = with_positions(assignments.select("cluster_id", "relations", *keys), order)
    return ranked.select(F.col("position").cast("bigint").alias("position"), "cluster_id", "relations")


# ---------------------------------------------------------------- k-means

def row_vectors(rows: DataFrame, keys: list[str], counts: DataFrame) -> DataFrame:
    """``keys`` with ``vector``, equal for rows whose TF-IDF vectors are equal.

    They are if the rows have the same terms in the same proportions.
    """
    terms = counts.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("term", "tf"))).alias("terms"), F.min("tf").alias("least"))
    shares = F.array_join(F.transform("terms", lambda t: F.concat_ws(" ", t["term"], t["tf"] / F.col("least"))), " ")
    named = terms.select(*keys, F.left(F.sha2(shares, 256), F.lit(32)).alias("vector"))
    return rows.select(*keys).join(named, keys, "left").withColumn("vector", F.coalesce("vector", F.lit("")))


def kmeans_assign(rows: DataFrame, keys: list[str], k: int = 10, text: str = "relations", copies: str | None = None) -> DataFrame:
    """Fit Euclidean k-means on the TF-IDF vectors and return ``rows`` with ``cluster_id``.

    ``k`` is lowered to the number of distinct vectors when there are fewer, and exactly
    that many clusters have rows.  Cluster ids count from 0 in order of their smallest
    row key.
    """
    counts = cut_lineage(term_counts(rows, keys, text))
    named = cut_lineage(row_vectors(rows, keys, counts))
    idf = idf_table(counts, named.select(row_count(copies)).scalar(), copies)
    vectors = named.groupBy("vector").agg(row_count(copies).alias("n"), F.min(F.struct(*keys)).alias("first"))
    firsts = vectors.select("vector", "first.*")
    weights = tfidf_from_counts(counts.join(firsts, keys), ["vector"], idf)
    clusters = cut_lineage(kmeans(weights, vectors.select("vector", "n"), k).join(vectors.select("vector", "first"), "vector"))
    order = clusters.groupBy("cluster").agg(F.min("first").alias("first"))
    renumber = order.select("cluster", (F.row_number().over(Window.orderBy("first")) - 1).cast("int").alias("cluster_id"))
    ids = clusters.join(F.broadcast(renumber), "cluster").select("vector", "cluster_id")
    named, ids = spread(named, ids, ["vector"], keys)
    return rows.join(named.join(ids, ["vector", "salt"]).select(*keys, "cluster_id"), keys)
