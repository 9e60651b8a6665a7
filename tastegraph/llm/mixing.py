"""Mixing documents to target weights when nobody knows for sure which domain
a document belongs to.

A classifier learned from a labelled table gives every document a probability
for each domain. The documents' sampling rates are then fitted so that the
expected tokens of each domain meet its share of the mixture.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from functools import reduce
from math import log

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.operators.ranking import stable

# Tokens end at white space and where signs other than stops follow a word.
BREAKS = r"[\x20\n]|(?=[!#$%&*|])(?<![!#$%&*|\x20\n])"
# A token speaks for or against a domain if the log ratio of its frequencies
# there and overall, times the root of its number of training texts, reaches this.
LEAST_GAIN = 10.0


def _variety(tokens: str) -> Column:
    """What part of the tokens is distinct, in eighths, as a token of its own."""
    return F.concat(F.lit(" distinct "), F.floor(8 * F.size(F.array_distinct(tokens)) / F.size(tokens)).cast("string"))


def domain_model(docs: DataFrame, labelled: DataFrame, domains: list[str], id_col: str, text_col: str,
                 domain_col: str, per_domain: int, entries: int) -> tuple[DataFrame, list[float]]:
    """A naive Bayes classifier: ``(token, w_0, w_1, ...)`` with what a token
    adds to each domain's log-likelihood, and the log of how common each is.
    Only tokens that are present count: which are absent depends on the
    language more than on the domain.

    Learned from the ``per_domain`` labelled documents of each domain with the
    smallest hash of their id; how common the domains are is counted over all
    labels. The table has the ``entries`` tokens that tell the domains apart
    best. Rare ones and those about as frequent in all domains are no evidence.
    """
    known = (labelled.select(id_col, F.col(domain_col).alias("domain")).where(F.col("domain").isin(domains))
             .dropDuplicates([id_col]).join(docs.select(id_col), id_col, "left_semi"))
    common = dict(known.groupBy("domain").count().collect())  # a row for each domain
    parts = [known.where(F.col("domain") == d).orderBy(F.xxhash64(id_col), id_col).limit(per_domain)
             for d in domains]
    chosen = stable(reduce(DataFrame.unionByName, parts))
    counts = (docs.select(id_col, F.split(F.col(text_col), BREAKS).alias("tokens")).join(F.broadcast(chosen), id_col)
              .select("domain", F.array_distinct(F.concat("tokens", F.array(_variety("tokens")))).alias("tokens"))
              .select("domain", F.explode_outer("tokens").alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("n"), *(
                  F.count(F.when(F.col("domain") == d, 1)).alias(f"n_{i}") for i, d in enumerate(domains))))
    of = range(len(domains))
    share = [(F.col(f"n_{i}") + 0.5) / (min(common.get(d, 0), per_domain) + 1.0) for i, d in enumerate(domains)]
    pool = F.log(reduce(Column.__add__, share) / len(share))
    apart = counts.select("token", "n", *((F.log(x) - pool).alias(f"w_{i}") for i, x in enumerate(share)))
    # A difference that chance may explain counts as none.
    gains = [F.abs(f"w_{i}") * F.sqrt("n") for i in of]
    told = (apart.withColumn("gain", F.greatest(*gains, F.lit(0.0))).where(F.col("gain") >= LEAST_GAIN)
            .orderBy(F.col("gain").desc(), "token").limit(entries)
            .select("token", *(F.when(g >= LEAST_GAIN, F.col(f"w_{i}")).otherwise(0.0).alias(f"w_{i}")
                               for i, g in enumerate(gains))))
    total = sum(common.values()) + len(domains)
    return stable(told), [log((common.get(d, 0) + 1) / total) for d in domains]


def domain_evidence(docs: DataFrame, weights: DataFrame, start: list[float], id_col: str,
                    text_col: str) -> DataFrame:
    """``(row, id, tokens, sums)``: the size of each document in tokens and its
    log-likelihood in each domain.

    The table of weights is bounded. Its tokens are looked for within each row,
    so only the few that are evidence become rows of their own.
    """
    telling = F.array(*(F.lit(r["token"]) for r in weights.select("token").collect())).cast("array<string>")
    # What is selected beside an explode is computed for every token, so only
    # columns that are ready stand there. A plain explode() would split each
    # text twice, as the planner first drops rows with empty arrays.
    split = docs.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"), F.col(id_col).alias("id"),
                        F.split(F.coalesce(F.col(text_col), F.lit("")), BREAKS).alias("all"))
    words = (split.select("row", "id", F.size("all").alias("tokens"), F.array_append(
        F.array_intersect("all", telling), _variety("all")).alias("found"))
        .select("row", "id", "tokens", F.explode_outer("found").alias("token")))
    of = range(len(start))
    return words.join(weights, "token", "left").groupBy("row", "id", "tokens").agg(F.array(
        *(F.coalesce(F.sum(f"w_{i}"), F.lit(0.0)) + start[i] for i in of)).alias("sums"))


def domain_posteriors(evidence: DataFrame, labelled: DataFrame, domains: list[str], start: list[float],
                      id_col: str, domain_col: str) -> DataFrame:
    """Add each document's own probabilities ``p_0, p_1, ...`` of the domains.

    Naive Bayes is far too sure, as it takes tokens for independent. A logistic
    regression from the log-likelihoods to the domains of all labelled documents
    corrects that: on average, the probabilities are as high as the domains are
    common among them.
    """
    of = range(len(domains))
    place = F.array_position(F.array(*map(F.lit, domains)), F.col(domain_col)) - 1
    known = labelled.select(F.col(id_col).alias("id"), place.cast("double").alias("label")).where(
        "label >= 0").dropDuplicates(["id"])
    # One document without evidence, shared by all domains, stands for what no label tells.
    unknown = evidence.sparkSession.createDataFrame([(start, float(i), 1 / len(domains)) for i in of],
                                                    "sums array<double>, label double, weight double")
    rows = evidence.join(known, "id").select("sums", "label", F.lit(1.0).alias("weight")).unionByName(unknown)
    fitted = LogisticRegression(family="multinomial", weightCol="weight", regParam=1e-4, maxIter=50).fit(
        rows.select(array_to_vector("sums").alias("features"), "label", "weight"))
    slopes, bias = fitted.coefficientMatrix.toArray().tolist(), fitted.interceptVector.toArray().tolist()
    logits = F.array(*(reduce(Column.__add__, (F.col("sums")[j] * slopes[i][j] for j in of)) + bias[i] for i in of))
    odds = evidence.withColumn("logits", logits).withColumn(
        "odds", F.transform("logits", lambda x: F.exp(x - F.array_max("logits"))))
    total = reduce(Column.__add__, (F.col("odds")[i] for i in of))
    return odds.select("row", "id", "tokens", *((F.col("odds")[i] / total).alias(f"p_{i}") for i in of))


def fit_rates(members: DataFrame, shares: list[float], tolerance: float = 1e-3) -> Column:
    """The sampling rate of each document, as an expression over ``members``.

    Projected gradient descent on the squared misses of the domains' expected
    tokens, from a rate of 1 for all. The gradient of a document depends only on
    its probabilities and on one number for each domain. These are scaled by how
    much the domains overlap among the documents in use, so a few steps are
    enough. A step is one aggregate, only its few sums reach the driver, and a
    document's rate follows from the numbers of all steps.

    It ends when every domain is within ``tolerance`` of its goal, or when steps
    no longer help; then a warning tells what is missed. The mixture is as large
    as the domain with the largest share allows without repeats.
    """
    of = range(len(shares))

    def rate(steps: list[list[float]]) -> Column:
        if not steps:
            return F.lit(1.0)
        return F.aggregate(F.array(*(F.array(*map(F.lit, s)) for s in steps)), F.lit(1.0), lambda r, step: F.greatest(
            F.lit(0.0), r - reduce(Column.__add__, (F.col(f"p_{i}") * step[i] for i in of))))

    def sums(steps: list[list[float]]) -> tuple[np.ndarray, np.ndarray]:
        """The domains' expected tokens, and those that each two share in documents in use."""
        rated = members.withColumn("rate", rate(steps))
        used = F.when(F.col("rate") > 0, F.col("tokens")).otherwise(0)
        row = rated.agg(*(F.sum(F.col(f"p_{i}") * F.col("tokens") * F.col("rate")) for i in of),
                        *(F.sum(F.col(f"p_{i}") * F.col(f"p_{j}") * used) for i in of for j in of)).first()
        found = np.array([x or 0.0 for x in row])
        return found[:len(shares)], found[len(shares):].reshape(len(shares), -1)

    steps: list[list[float]] = []
    now, overlap = sums(steps)
    most = max(of, key=lambda i: shares[i])
    goal = np.array(shares) * now[most] / shares[most]
    size = np.maximum(goal, 1.0)
    part = 1.0
    while (miss := np.abs((now - goal) / size).max()) > tolerance:
        tried = [*steps, (part * (np.linalg.pinv(overlap) @ (now - goal))).tolist()]
        then, shared = sums(tried)
        if np.abs((then - goal) / size).max() < 0.99 * miss:
            steps, now, overlap, part = tried, then, shared, 1.0
        elif part > 0.1:
            part /= 2  # rates that stopped at 0 made the step too long
        else:
            warnings.warn(f"a domain misses its share of the mixture by {miss:.1%}", stacklevel=2)
            break
    return rate(steps)


def mix_domains(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], id_col: str = "doc_id",
                text_col: str = "text", domain_col: str = "domain", per_domain: int = 1000,
                entries: int = 500) -> DataFrame:
    """``(id, tokens, posterior, rate, copies)`` for each document.

    ``targets`` gives each domain's share of the mixture's tokens, and
    ``labelled`` the domain of some documents. ``posterior`` maps each domain
    to its probability, ``rate`` is how often the document belongs in the
    mixture, and ``copies`` that rate as a whole number: its fraction decides
    by a hash, so a rerun draws the same documents.

    A null text is one empty token. Rows equal in id and text are one document.
    Labels of other domains or of unknown documents are ignored; without any,
    all domains are equally likely. A domain without documents can't be filled.
    An empty table gives an empty result, and other columns are ignored.
    """
    domains = list(targets)
    shares = [targets[d] / sum(targets.values()) for d in domains]
    weights, start = domain_model(docs, labelled, domains, id_col, text_col, domain_col, per_domain, entries)
    evidence = stable(domain_evidence(docs, weights, start, id_col, text_col))
    members = stable(domain_posteriors(evidence, labelled, domains, start, id_col, domain_col))
    rated = members.withColumn("rate", fit_rates(members, shares))
    draw = F.pmod(F.xxhash64("row", F.lit("draw")), F.lit(1_000_003)) / 1_000_003.0
    posterior = F.create_map(*(x for i, d in enumerate(domains) for x in (F.lit(d), F.col(f"p_{i}"))))
    return rated.select(F.col("id").alias(id_col), F.col("tokens").cast("long"), posterior.alias("posterior"), "rate",
                        (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")).alias("copies"))
