from farehouse.llm.workers import (
    BATCH_BYTES_SETTING,
    DEFAULT_BATCH_BYTES,
    prepare_workers,
)


def test_sets_default_batch_size_unless_already_configured(spark):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(BATCH_BYTES_SETTING, "1m")
    for session in (default_session, tuned_session):
        prepare_workers(session)
    assert default_session.conf.get(BATCH_BYTES_SETTING) == str(DEFAULT_BATCH_BYTES)
    assert tuned_session.conf.get(BATCH_BYTES_SETTING) == "1m"
