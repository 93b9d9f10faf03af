"""Tests for bucket configuration, using dummy endpoints and credentials."""

import pytest

from tallyhouse.sources.object_store import Bucket


def test_hadoop_credentials_are_scoped_to_bucket(spark):
    session = spark.newSession()
    bucket = Bucket("raw", "http://store.example:9000", "made-up-key", "made-up-secret")
    bucket.attach(session)

    hadoop_conf = session._jsparkSession.sessionState().newHadoopConf()
    assert hadoop_conf.get("fs.s3a.bucket.raw.secret.key") == "made-up-secret"
    assert hadoop_conf.get("fs.s3a.bucket.raw.connection.ssl.enabled") == "false"
    assert hadoop_conf.get("fs.s3a.secret.key") is None
    assert bucket.uri("/flights") == "s3a://raw/flights"
    assert "made-up" not in repr(bucket)


def test_uses_anonymous_access_without_credentials():
    settings = Bucket("open", "store.example").settings()
    assert "Anonymous" in settings["fs.s3a.bucket.open.aws.credentials.provider"]
    assert settings["fs.s3a.bucket.open.connection.ssl.enabled"] == "true"


def test_rejects_access_key_without_secret_key():
    with pytest.raises(ValueError, match="both"):
        Bucket("raw", "store.example", access_key="made-up-key")
