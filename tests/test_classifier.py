"""The location classifier on made-up readings whose hazard depends on season, judged on held-out rows."""

import random

from reading_rows import record, records_df
from tremorlab.plans import classifier


def test_trees_beat_the_linear_model_when_hazard_is_seasonal(spark):
    rnd = random.Random(21)
    rows = []
    for i in range(3000):
        month = rnd.randint(1, 12)
        lat, lon = round(rnd.uniform(-18, -3), 3), round(rnd.uniform(-81, -69), 3)
        # Made up for the test: strong peaks in the southern summer months only.
        strong = month in (12, 1, 2) or (month in (6, 7) and lat > -10)
        ns = round(rnd.uniform(0.25, 1.0) if strong else rnd.uniform(0.0, 0.15), 3)
        rows.append(record("NORTE", f"2021{month:02d}15", lat, lon, 0.1, ns, 0.05, i))
    rows.append(record("NORTE", "2021023", -5.0, -70.0, 0.1, 0.9, 0.1, 9_999))  # undated reading
    rows.append(rows[0])  # a re-delivered reading: same record_id, kept on one side of the split
    result = {r["model"]: r for r in classifier.hazard_location_classifier(spark, records_df(spark, rows)).collect()}
    trees, linear = result["boosted_trees_position_date"], result["logistic_position"]
    assert trees["n_train"] + trees["n_test"] == len(rows)
    assert trees["auc"] > 0.95
    assert trees["auc"] > linear["auc"] + 0.2
    assert trees["accuracy"] > 0.9


def test_split_keeps_copies_of_a_record_together(spark):
    rows = [record("NORTE", "20210101", -5.0, -70.0, 0.1, 0.3, 0.1, i // 3) for i in range(300)]
    train, test = classifier.split_by_record(classifier.classifier_rows(records_df(spark, rows)))
    shared = train.select("record_id").intersect(test.select("record_id")).count()
    assert shared == 0 and train.count() + test.count() == 300


def test_trees_learn_many_readings_alike_as_one_weighted_row(spark, monkeypatch):
    learnt = []

    class Watched(classifier.GBTClassifier):
        def _fit(self, dataset):
            learnt.append(dataset.count())
            return super()._fit(dataset)

    monkeypatch.setattr(classifier, "GBTClassifier", Watched)
    monkeypatch.setattr(classifier, "SINGLE_READINGS", 1_000, raising=False)
    # Made up for the test: two stations and two months, so eight kinds of readings with their labels.
    rows = [record("NORTE", f"20210{1 + i % 2}15", -5.0 - i // 2 % 2, -70.0, 0.1, 0.3 if i % 3 else 0.1, 0.05, i) for i in range(2000)]
    result = classifier.hazard_location_classifier(spark, records_df(spark, rows), max_iter=2).collect()
    assert [r["n_train"] + r["n_test"] for r in result] == [2000, 2000]
    assert learnt == [8]
