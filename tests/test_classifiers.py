import numpy as np
import pandas as pd
import pytest

from scansift.operators.classifiers import LabelClassifier, decision_rules
from scansift.queries.fitted_models import mirai_classifier, mirai_decision_rules
from tests.helpers import (
    assert_same_rows,
    reference_top_ports,
    port_set,
    make_profiles,
    read_rows,
)
from tests.made_up_tables import write_tables


def area_under_roc(scores, labels: np.ndarray) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    u_statistic = ranks[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (~labels).sum())


def impurity(*leaves: list[bool]) -> float:
    return sum(
        sum(leaf) * (len(leaf) - sum(leaf)) / len(leaf) for leaf in leaves if leaf
    )


def test_classifier_outperforms_single_port_baselines_on_holdout(spark, medium_dir):
    rows = read_rows(medium_dir)
    result = mirai_classifier(spark, medium_dir).toPandas()
    assert len(result) == len(rows) and result.score.between(0, 1).all()

    with_labels = result[result.mirai.notna()]
    holdout = with_labels[with_labels.held_out]
    prior = with_labels[~with_labels.held_out].mirai.mean()
    labels = holdout.mirai.to_numpy(dtype=bool)
    scores = holdout.score.to_numpy()
    assert ((scores - labels) ** 2).mean() < ((prior - labels) ** 2).mean()

    ports_by_scanner = {row["scanner_id"]: port_set(row) for row in rows}
    for port in reference_top_ports(rows):
        flags = [
            port in ports_by_scanner[scanner_id] for scanner_id in holdout.scanner_id
        ]
        assert area_under_roc(scores, labels) > area_under_roc(flags, labels)


def test_scores_ignore_holdout_labels_and_non_feature_columns(spark, odd_dir, tmp_path):
    modified_rows = [
        row
        | {"country": "elsewhere", "bytes": 1, "lifetime": 1.0}
        | ({"mirai": not row["mirai"]} if row["scanner_id"] % 5 == 0 else {})
        for row in read_rows(odd_dir)
    ]
    before = mirai_classifier(spark, odd_dir).select("scanner_id", "score").collect()
    after = mirai_classifier(
        spark, write_tables(tmp_path, {"scanner_profiles": modified_rows})
    )
    assert all(0 <= score <= 1 for _, score in before)
    assert_same_rows(after.select("scanner_id", "score"), before)


def test_classifier_learns_rare_port(spark):
    common_ports = [str(port) for port in range(150)] * 12
    profiles = make_profiles(
        spark,
        common_ports + ["48101"] * 10,
        mirai=[False] * len(common_ports) + [True] * 10,
    )
    scored_df = LabelClassifier.fit(profiles).score(
        make_profiles(spark, ["48101", "7", "48102"])
    )
    rare, common, unseen = (
        row.score for row in scored_df.orderBy("scanner_id").collect()
    )
    assert rare > 0.4 and max(common, unseen) < 0.01


def test_classifier_handles_single_class_training_data(spark):
    profiles = make_profiles(spark, ["23", "80", None], mirai=[False, False, None])
    scores_df = LabelClassifier.fit(profiles).score(profiles).select("score")
    assert_same_rows(scores_df, [(0.0,)] * 3)


def test_decision_rules_recover_synthetic_rule(spark):
    port_strings = ["23-2323"] * 4 + ["23-2323-80"] * 2 + ["23"] * 5 + ["80"] * 3
    profiles = make_profiles(
        spark, port_strings, mirai=[True] * 4 + [False] * 9 + [None]
    )
    assert_same_rows(
        decision_rules(profiles),
        [(["2323"], ["80"], 4, 4), (["2323", "80"], [], 2, 0), ([], ["2323"], 7, 0)],
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_rules_partition_scanners_and_outperform_decision_stumps(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    rows = read_rows(data_dir)
    samples = [
        (port_set(row), row["mirai"]) for row in rows if row["mirai"] is not None
    ]
    top_ports = reference_top_ports(rows)
    leaves = []
    match_counts = np.zeros(len(samples))
    for rule in mirai_decision_rules(spark, data_dir).collect():
        required, excluded = port_set(rule.has_ports), port_set(rule.lacks_ports)
        mask = [required <= ports and not excluded & ports for ports, _ in samples]
        leaves.append(
            [
                label
                for (_, label), matched in zip(samples, mask, strict=True)
                if matched
            ]
        )
        match_counts += mask
        assert len(required | excluded) <= 5 and required | excluded <= set(top_ports)
        assert (rule.scanners, rule.labelled) == (len(leaves[-1]), sum(leaves[-1]))
    assert all(leaves) and (match_counts == 1).all()

    def stump_impurity(port: str) -> float:
        branches = (
            [label for ports, label in samples if (port in ports) == flag]
            for flag in (0, 1)
        )
        return impurity(*branches)

    assert impurity(*leaves) <= 0.95 * min(map(stump_impurity, top_ports))
