"""Content and genre similarity between titles.

All-pairs similarity is quadratic whatever the engine. Joining titles on shared terms or genres emits
every pair that shares a common one, which explodes on frequent ones. Instead pairs of blocks of titles
meet in one task each, which keeps only each title's best ``k`` (see :mod:`toonlake.operators.blocks`): exact,
with memory bounded by the block size, and the shuffle carries ``k`` candidates per title per block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toonlake.functions.exact import cents, half_up_ratio
from toonlake.operators.blocks import block_topk
from toonlake.operators.nested import entity_names
from toonlake.session import checkpointed

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def english_stop_words() -> list[str]:
    """Spark's built-in English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def content_text(titles: DataFrame) -> DataFrame:
    """Synopsis, genre names, studio names, format and source joined by single spaces."""
    parts = [
        F.coalesce(F.col("synopsis"), F.lit("")),
        F.coalesce(F.array_join(entity_names("genres"), " "), F.lit("")),
        F.coalesce(F.array_join(entity_names("studios"), " "), F.lit("")),
        F.coalesce(F.col("type"), F.lit("")),
        F.coalesce(F.col("source"), F.lit("")),
    ]
    return titles.select("mal_id", F.concat_ws(" ", *parts).alias("content_text"))


def tfidf_vectors(docs: DataFrame, stop_words: list[str] | None = None, max_features: int = 5000,
                  id_col: str = "mal_id", text_col: str = "content_text") -> DataFrame:
    """L2-normalised TF-IDF weights ``(id, term, weight)`` over the most frequent terms.

    idf is ``ln((1+N)/(1+df)) + 1``. The vocabulary is a global top-``max_features`` by total
    count (ties by term), small and bounded, so it is broadcast to the term counts.
    """
    stop = english_stop_words() if stop_words is None else stop_words
    n_docs = docs.agg(F.count(F.lit(1)).cast("double")).scalar()
    tokens = docs.select(id_col, F.explode(F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(TOKEN_PATTERN), 0)).alias("term"))
    if stop:
        tokens = tokens.filter(~F.col("term").isin(stop))
    tf = tokens.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))
    per_term = tf.groupBy("term").agg(F.sum("tf").alias("_total"), F.count(F.lit(1)).alias("_df"))
    vocab = per_term.orderBy(F.col("_total").desc(), F.col("term").asc()).limit(max_features).select(
        "term", (F.log((1 + n_docs) / (1 + F.col("_df"))) + 1).alias("_idf")
    )
    raw = tf.join(F.broadcast(vocab), "term").select(id_col, "term", (F.col("tf") * F.col("_idf")).alias("_w"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term", (F.col("_w") / norm).alias("weight")).filter(F.col("weight") > 0)


def term_index(vectors: DataFrame) -> DataFrame:
    """Vocabulary terms numbered 0..V-1 (bounded by the vocabulary size)."""
    terms = vectors.select("term").distinct()
    return terms.select("term", (F.row_number().over(Window.orderBy("term")) - 1).alias("idx"))


def sparse_rows(vectors: DataFrame, items: DataFrame | None = None, id_col: str = "mal_id") -> tuple[DataFrame, int]:
    """One row per item with its vector as parallel ``idx``/``val`` arrays, and the dimension.

    ``items`` (a column ``id_col``) adds items without any terms, as empty vectors.
    """
    index = term_index(vectors)
    dim = index.agg(F.count(F.lit(1))).first()[0]
    rows = vectors.join(F.broadcast(index), "term").groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.struct("idx", "weight"))).alias("_e")
    ).select(id_col, F.col("_e.idx").alias("idx"), F.col("_e.weight").alias("val"))
    if items is not None:
        rows = items.select(id_col).distinct().join(rows, id_col, "left").select(
            id_col,
            F.coalesce("idx", F.array().cast("array<int>")).alias("idx"),
            F.coalesce("val", F.array().cast("array<double>")).alias("val"),
        )
    return rows, int(dim)


def dense_rows(vectors: DataFrame, id_col: str, vec_col: str, dim: int | None = None) -> tuple[DataFrame, int]:
    """Dense vectors (e.g. learned factors) as unit-length ``idx``/``val`` rows."""
    if dim is None:
        dim = len(vectors.select(vec_col).first()[0])
    norm = F.sqrt(F.aggregate(F.col(vec_col), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    with_norm = vectors.select(id_col, vec_col, norm.alias("_norm"))
    unit = F.transform(F.col(vec_col), lambda x: x.cast("double") / F.col("_norm"))
    rows = with_norm.select(
        id_col, F.sequence(F.lit(0), F.lit(dim - 1)).alias("idx"),
        F.when(F.col("_norm") > 0, unit).otherwise(F.array_repeat(F.lit(0.0), dim)).alias("val"),
    )
    return rows, dim


def content_similarity_topk(vectors: DataFrame, k: int = 50, block_size: int | None = None) -> DataFrame:
    """Each title's ``k`` most similar other titles by positive content cosine (4 dp output)."""
    rows, dim = sparse_rows(vectors)
    top = block_topk(rows, dim, k, include_zero=False, block_size=block_size)
    return top.select(
        F.col("a").alias("anime_id"), "position", F.col("b").alias("recommended_anime_id"),
        F.round("cos", 4).alias("cosine"),
    )


def pair_cosine(pairs: DataFrame, vectors: DataFrame, a: str = "anime_id", b: str = "recommended_anime_id") -> DataFrame:
    """Exact content cosine of given pairs (0 when they share no term or lack vectors).

    Each pair meets the sparse rows of its two titles and the dot product is taken on Arrow
    batches with NumPy, so the work is one pass over the pairs rather than a join per term.
    """
    rows, _ = sparse_rows(vectors)
    ra = rows.select(F.col("mal_id").alias(a), F.col("idx").alias("_ia"), F.col("val").alias("_va"))
    rb = rows.select(F.col("mal_id").alias(b), F.col("idx").alias("_ib"), F.col("val").alias("_vb"))
    joined = pairs.join(ra, a, "left").join(rb, b, "left")
    out_cols = pairs.columns

    def dots(batches):
        for pdf in batches:
            values = np.zeros(len(pdf))
            for i, (ia, va, ib, vb) in enumerate(zip(pdf["_ia"], pdf["_va"], pdf["_ib"], pdf["_vb"])):
                if ia is None or ib is None or len(ia) == 0 or len(ib) == 0:
                    continue
                _, pa, pb = np.intersect1d(ia, ib, assume_unique=True, return_indices=True)
                values[i] = float(np.dot(np.asarray(va)[pa], np.asarray(vb)[pb]))
            out = pdf[out_cols].copy()
            out["content"] = values
            yield out

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pairs.schema.fields) + ", content double"
    return joined.mapInPandas(dots, schema)


class ContentIndex:
    """A bounded set of titles to compare with: those heaviest in each term, and the hubs.

    Holds the titles' sparse vectors one after another, each term's list of titles, and the list of
    hubs, the titles with the most terms. Most nearest neighbours are hubs, since a text of many
    common words is close to every other; the rest share a term that weighs much in both.
    """

    def __init__(self, rows: pd.DataFrame, lists: dict[int, list[int]], hubs: list[int]):
        rows = rows.sort_values("mal_id")
        self.ids = rows["mal_id"].to_numpy()
        self.ends = np.append(0, np.cumsum([len(i) for i in rows["idx"]])).astype(np.int64)
        self.idx = np.concatenate([np.zeros(0, np.int32), *rows["idx"]]).astype(np.int32)
        self.val = np.concatenate([np.zeros(0), *rows["val"]])
        self.lists = {term: np.searchsorted(self.ids, ids) for term, ids in lists.items()}
        self.hubs = np.searchsorted(self.ids, hubs)

    def candidates(self, own: int, idx: np.ndarray, val: np.ndarray, heavy: int) -> np.ndarray:
        """Places of the hubs and of the titles listed under the ``heavy`` heaviest terms, without ``own``."""
        terms = idx[np.argsort(-val, kind="stable")[:heavy]]
        found = np.unique(np.concatenate([self.hubs, *(self.lists[t] for t in terms.tolist())]))
        return found[self.ids[found] != own]

    def cosines(self, places: np.ndarray, vector: np.ndarray) -> np.ndarray:
        """Dot products of a dense vector with the titles at ``places``."""
        starts, sizes = self.ends[places], self.ends[places + 1] - self.ends[places]
        ends = np.cumsum(sizes)
        at = np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes)
        return np.add.reduceat(vector[self.idx[at]] * self.val[at], ends - sizes) if len(at) else np.zeros(0)


# Vector entries of an index, which every task holds: about 200 MB.
INDEX_ENTRIES = 1 << 24


def content_index(rows: DataFrame, listed: int = 24, hubs_factor: float = 2.0) -> ContentIndex:
    """Index of the ``listed`` heaviest titles of each term and ``hubs_factor * sqrt(n)`` hubs.

    The lists cover at most the vocabulary times ``listed`` titles, however many there are. They and the
    hubs are shortened alike if their vectors would exceed :data:`INDEX_ENTRIES`.
    """
    entries = rows.select("mal_id", F.size("idx").alias("size"), F.explode(F.arrays_zip("idx", "val")).alias("e"))
    order = Window.partitionBy("term").orderBy(F.round("weight", 9).desc(), "mal_id")
    heads = entries.select("mal_id", "size", F.col("e.idx").alias("term"), F.col("e.val").alias("weight")).select(
        "term", "mal_id", "size", F.row_number().over(order).alias("place")
    ).filter(F.col("place") <= listed)
    longest = rows.select(F.lit(-1).alias("term"), "mal_id", F.size("idx").alias("size")).orderBy(F.desc("size"), "mal_id")
    hubs = longest.limit(math.ceil(hubs_factor * math.sqrt(rows.count()))).withColumn("place", F.lit(0))
    chosen = heads.unionByName(hubs).toPandas().sort_values(["term", "place", "size", "mal_id"], ascending=[True, True, False, True])
    while len(chosen) and chosen.drop_duplicates("mal_id")["size"].sum() > INDEX_ENTRIES:
        place = chosen.groupby("term").cumcount()
        chosen = chosen[place < chosen.groupby("term")["term"].transform("size") // 2]
    ids = rows.sparkSession.createDataFrame(chosen[["mal_id"]].drop_duplicates(), "mal_id long")
    lists = {int(t): g.to_list() for t, g in chosen.groupby("term")["mal_id"]}
    return ContentIndex(rows.join(F.broadcast(ids), "mal_id", "left_semi").toPandas(), lists, lists.pop(-1, []))


def approx_content_neighbours(vectors: DataFrame, k: int = 10, heavy: int = 12, listed: int = 24) -> DataFrame:
    """Approximate top-``k`` content neighbours, at a cost per title that grows with the square root of their number.

    Each title is compared with the hubs and with the titles listed under its ``heavy`` heaviest
    terms (see :class:`ContentIndex`), at most ``heavy * listed + 2 * sqrt(n)`` others. The index is
    bounded and goes to every task, so no title moves. Reported cosines are exact; a neighbour that is
    no hub and in none of the lists can be missed, which is the approximation.
    """
    spark = vectors.sparkSession
    # As many parts as a shuffle has: the comparisons, not the vectors' bytes, take the time.
    rows, dim = sparse_rows(vectors.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "mal_id"))
    rows = checkpointed(rows)
    index = spark.sparkContext.broadcast(content_index(rows, listed))

    def search(batches):
        found = index.value
        vector = np.zeros(dim)
        for pdf in batches:
            near, values = [], []
            for own, idx, val in zip(pdf["mal_id"], pdf["idx"], pdf["val"]):
                places = found.candidates(own, idx, val, heavy)
                vector[idx] = val
                cosines = found.cosines(places, vector)
                vector[idx] = 0
                best = np.argsort(-np.round(cosines, 9), kind="stable")[:k]
                best = best[cosines[best] > 0]
                near.append(found.ids[places[best]])
                values.append(cosines[best])
            sizes = np.array([len(v) for v in values], dtype=np.int64)
            if sizes.sum():
                yield pd.DataFrame({
                    "anime_id": np.repeat(pdf["mal_id"].to_numpy(), sizes),
                    "position": np.concatenate([np.arange(1, n + 1) for n in sizes]),
                    "recommended_anime_id": np.concatenate(near), "cosine": np.concatenate(values),
                })

    schema = "anime_id long, position int, recommended_anime_id long, cosine double"
    return rows.mapInPandas(search, schema).withColumn("cosine", F.round("cosine", 4))


def _score_parts(ga: str, ra: str, gb: str, rb: str) -> tuple:
    """Numerator and denominator of the pair score: score * 10000 * |union| is a whole number,
    4000*|inter| + 6000*|union| - 6*|ra-rb|*|union| with scores in hundredths."""
    inter = F.size(F.array_intersect(ga, gb))
    union = F.size(F.array_union(ga, gb))
    num = F.lit(4000) * inter + F.lit(6000) * union - F.lit(6) * F.abs(F.col(ra) - F.col(rb)) * union
    return num.cast("long"), (F.lit(10000) * union).cast("long")


def _genre_and_score(shared: np.ndarray, left: dict, right: dict) -> np.ndarray:
    """10000 times the pair score, from the numbers of shared genres. It divides whole numbers, so equal scores stay equal."""
    union = left["_size"][:, None] + right["_size"] - shared
    value = np.abs(left["_r"][:, None] - right["_r"])
    value *= -6
    value += 6000
    value *= union
    value += 4000 * shared
    value /= union
    value[shared == 0] = -np.inf
    return value


def genre_score_similarity(titles: DataFrame, k: int = 50) -> DataFrame:
    """``0.4*Jaccard(genres) + 0.6*(1 - |score_a - score_b|/10)`` for titles sharing a genre name,
    best ``k`` per title, with the first two shared names as the explanation.

    The numbers of shared genres are dot products, so pairs of blocks of titles give each title's best
    ``k``; only these pairs meet their genre names again.
    """
    scored = checkpointed(titles.filter(F.col("score").isNotNull()).select(
        "mal_id", cents("score").cast("long").alias("_r"),
        F.array_sort(F.array_distinct(F.filter(entity_names("genres"), lambda x: x.isNotNull()))).alias("_g"),
    ).filter(F.size("_g") > 0))
    rows, dim = sparse_rows(scored.select("mal_id", F.explode("_g").alias("term"), F.lit(1.0).alias("weight")))
    traits = scored.select("mal_id", F.col("_r").cast("double").alias("_r"), F.size("_g").cast("double").alias("_size"))
    best = block_topk(rows.join(traits, "mal_id"), dim, k, include_zero=True, value=_genre_and_score, traits=("_r", "_size"))
    a = scored.select(F.col("mal_id").alias("a"), F.col("_g").alias("ga"), F.col("_r").alias("ra"))
    b = scored.select(F.col("mal_id").alias("b"), F.col("_g").alias("gb"), F.col("_r").alias("rb"))
    num, den = _score_parts("ga", "ra", "gb", "rb")
    shared = F.slice(F.array_sort(F.array_intersect("ga", "gb")), 1, 2)
    return best.join(a, "a").join(b, "b").select(
        F.col("a").alias("anime_id"), F.col("b").alias("recommended_anime_id"),
        half_up_ratio(num, den, 2).alias("similarity_score"),
        F.concat(F.lit("Genre overlap ("), F.array_join(shared, ", "), F.lit(") & rating match")).alias("explanation"),
    )
