"""Invalid options and settings are rejected before any job starts."""

from types import SimpleNamespace

import pytest

from paraloom.options import (
    FeatureOptions,
    JobOptions,
    SplitRule,
    TextOptions,
    TrainingOptions,
)
from paraloom.runtime import CHECKPOINT_SETTING, checkpoint_root, new_scratch_path


def test_parses_split_types():
    assert SplitRule.parse("html") == SplitRule(None)
    assert SplitRule.parse("80") == SplitRule(80)
    assert SplitRule.parse("80+", ".;") == SplitRule(80, ".;")


@pytest.mark.parametrize(
    ("options", "values"),
    [
        *(
            (TextOptions, {"split_type": split_type})
            for split_type in ("0", "0+", "-1", "words", "", "5++", "５")
        ),
        (TextOptions, {"stop_characters": ""}),
        (TextOptions, {"granularity": "coarse"}),
        (TextOptions, {"default_charset": "klingon"}),
        (FeatureOptions, {"bucket_count": 0}),
        (TrainingOptions, {"optimizer": "gibbs"}),
        (TrainingOptions, {"topic_count": 1}),
        (TrainingOptions, {"max_iterations": 0}),
        (TrainingOptions, {"word_prior": 1.0}),
        (JobOptions, {"topic_threshold": 1.0}),
    ],
)
def test_rejects_invalid_values(options, values):
    with pytest.raises(ValueError):
        options(**values)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert (
        new_scratch_path(spark)
        .removeprefix("file:")
        .startswith(spark.conf.get(CHECKPOINT_SETTING))
    )
    assert new_scratch_path(spark) != new_scratch_path(spark)


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_online_training_runs_one_epoch_on_large_corpus():
    schedules = [
        TrainingOptions().online_schedule(count)
        for count in (0, 1_000, 5_000_000, 10**12)
    ]
    assert schedules == [(8, 24), (8, 24), (50, 50), (100, 100)]
