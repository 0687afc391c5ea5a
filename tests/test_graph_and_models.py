"""Connected components against a union-find, and the learned and fuzzy jobs."""

import datetime as dt
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from benefactor.operators import donations as ops
from benefactor.operators.graph import connected_components
from benefactor.plans import common, models
from benefactor.plans.emails import suggest_domain_fixes


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for n, l in edges:
        find(n)
        if l in by_link:
            a, b = find(n), find(by_link[l])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_link[l] = n
    return {n: find(n) for n in parent}


def test_components_match_union_find(spark):
    edges = [(f"n{i:02d}", f"l{i:02d}") for i in range(20)] + [(f"n{i + 1:02d}", f"l{i:02d}") for i in range(0, 19, 2)]
    edges += [("hub1", "H"), ("hub2", "H"), ("hub3", "H"), ("n05", "H"), ("solo", "S")]
    edges += [(f"c{i}", f"chain{i}") for i in range(12)] + [(f"c{i + 1}", f"chain{i}") for i in range(11)]
    df = spark.createDataFrame(edges, "node string, link string")
    got = {r["node"]: r["component"] for r in connected_components(df, "node", "link").collect()}
    assert got == union_find(edges)


def test_components_match_union_find_on_random_graphs(spark):
    rng = random.Random(7)
    edges = []
    for g in range(3):
        nodes = [f"g{g}-{i:03d}" for i in range(150)]
        links = [f"g{g}-L{j:02d}" for j in range(60)]
        edges += [(rng.choice(nodes), rng.choice(links)) for _ in range(120)]
    # A long path whose node names run against its order.
    path = [f"p{rng.randrange(10**6):06d}-{i}" for i in range(40)]
    edges += [(path[i], f"P{i}") for i in range(40)] + [(path[i + 1], f"P{i}") for i in range(39)]
    df = spark.createDataFrame(edges, "node string, link string")
    got = {r["node"]: r["component"] for r in connected_components(df, "node", "link").collect()}
    assert got == union_find(edges)


def test_lapse_model_ranks_2024_givers(spark, sf001):
    scores = models.donor_lapse_model(spark, sf001)
    paid = ops.filter_paid(common.donations(spark, sf001))
    labels = models.gave_in_year(paid, 2024)
    joined = scores.join(labels, "patron_id", "left").fillna({"label": 0.0})
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    assert auc >= 0.65
    assert joined.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_lapse_features_ignore_gifts_after_cutoff(spark):
    paid = spark.createDataFrame(
        [(1, "a", 10, dt.datetime(2022, 5, 1)), (2, "a", 10, dt.datetime(2024, 2, 1))],
        "source_row long, patron_id string, amount int, ts timestamp_ntz",
    ).withColumn("amount", F.col("amount").cast("decimal(24,6)"))
    no_email = spark.createDataFrame([], "patron_id string, has_email double")
    f = models.giving_features(paid, no_email, dt.datetime(2024, 1, 1)).first()
    assert f["log_gifts"] == __import__("math").log1p(1)


def test_fuzzy_duplicates_link_same_person(spark):
    # Made-up people for the test.
    kept = spark.createDataFrame(
        [
            (1, "1", "José", "Osei", "Jan 2, 2003", "jose@a.test", None, None, None, None),
            (2, "2", "JOSE", "osei", "Feb 9, 2010", "jose@a.tset", None, None, None, None),
            (3, "3", "Ana", "Bell", "Jan 2, 2003", None, None, None, None, None),
            (4, "4", "Ana", "Bell", "Jan 2, 2003", None, None, None, None, None),
            (5, "5", "Ana", "Bell", "Mar 3, 2003", None, None, None, None, None),
            (6, "6", None, None, None, "jose@a.test", "Acme", None, None, None),
        ],
        "source_row long, patron_id string, first_name string, last_name string, date_entered string, "
        "primary_email string, company string, salutation string, title string, tags string",
    )
    addresses = kept.select("patron_id", F.col("primary_email").alias("email")).where("email is not null")
    from benefactor.operators.graph import connected_components as cc

    keys = models.duplicate_person_keys(kept, addresses)
    comps = {r["patron_id"]: r["component"] for r in cc(keys, "patron_id", "key").collect()}
    assert comps["1"] == comps["2"] == "1"
    assert comps["3"] == comps["4"] == "3"
    assert comps.get("5") == "5" and "6" not in comps


def test_near_names_with_one_address_are_one_person(spark):
    # Made-up people for the test.
    names = ["Jon Smith", "John Smith", "Mary Smith", "Mark Smith", "Katherine Bell", "Katharine Bell", "Иван Петров", "Иван Петров", "Анна Петров"]
    people = [(i, str(i), *n.split(), None, "home@a.test", None, None, None, None) for i, n in enumerate(names)]
    kept = spark.createDataFrame(
        people,
        "source_row long, patron_id string, first_name string, last_name string, date_entered string, "
        "primary_email string, company string, salutation string, title string, tags string",
    )
    keys = models.duplicate_person_keys(kept, kept.select("patron_id", F.col("primary_email").alias("email")))
    found = {r["patron_id"]: r["component"] for r in connected_components(keys, "patron_id", "key").collect()}
    assert [found[str(i)] for i in range(9)] == ["0", "0", "2", "3", "4", "4", "6", "6", "8"]


def test_a_short_name_that_fits_several_longer_ones_links_none(spark):
    # Made-up people for the test: Jon may be John or Joan at the first address, and is John at the second.
    people = [("1", "jon", "a"), ("2", "john", "a"), ("3", "joan", "a"), ("4", "jon", "b"), ("5", "john", "b"), ("6", "john", "b")]
    keyed = spark.createDataFrame([(i, first, "bell", where) for i, first, where in people], "patron_id string, first string, last string, evidence string")
    found = {r["patron_id"]: r["component"] for r in connected_components(models.near_names(keyed), "patron_id", "key").collect()}
    assert found == {"1": "1", "2": "2", "3": "3", "4": "4", "5": "4", "6": "4"}


def test_domain_typos_suggest_nearest_common_domain(spark):
    counts = spark.createDataFrame(
        [("mailbox.test", 500), ("inboxly.test", 300), ("mailbox.tset", 5), ("inboxxly.test", 4), ("unrelated.zz", 3)],
        "domain string, addresses long",
    )
    got = {r["domain"]: (r["suggestion"], r["distance"]) for r in suggest_domain_fixes(counts, 0.05).collect()}
    assert got == {"mailbox.tset": ("mailbox.test", 2), "inboxxly.test": ("inboxly.test", 1)}


def test_names_far_from_all_others_get_one_key(spark):
    # Made-up people for the test.
    people = [("1", "katherine", "bell"), ("2", "katharine", "bell"), ("3", "leopold", "winterbourne")]
    keyed = spark.createDataFrame([(*p, "a") for p in people], "patron_id string, first string, last string, evidence string")
    keys = [r["patron_id"] for r in models.near_names(keyed).collect()]
    assert keys.count("3") == 1 and keys.count("1") == keys.count("2") == 2


def test_a_year_is_split_at_a_cutoff_inside_it(spark):
    gifts = [(1, "a", 10, dt.datetime(2022, 5, 1)), (2, "a", 10, dt.datetime(2022, 8, 1)), (3, "a", 10, dt.datetime(2022, 9, 1))]
    paid = spark.createDataFrame(gifts, "source_row long, patron_id string, amount int, ts timestamp_ntz")
    yearly = models.yearly_giving(paid, dt.datetime(2022, 7, 1), dt.datetime(2023, 7, 1))
    assert sorted(r["gifts"] for r in yearly.collect()) == [1, 2]
