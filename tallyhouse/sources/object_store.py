"""Bucket configuration for S3-compatible object stores.

The cluster needs the ``hadoop-aws`` package that matches its Hadoop version.
"""

import os
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

NAME_SETTING = "spark.tallyhouse.bucket.name"
ENDPOINT_SETTING = "spark.tallyhouse.bucket.endpoint"


@dataclass(frozen=True)
class Bucket:
    """Connection settings for a bucket. Access is anonymous if no credentials are given."""

    name: str
    endpoint: str
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        if (self.access_key is None) != (self.secret_key is None):
            raise ValueError("Give both an access key and a secret key, or neither.")

    @classmethod
    def from_environment(cls, name: str, endpoint: str) -> "Bucket":
        """Read credentials from environment variables to keep them off the command line."""
        credentials = map(
            os.environ.get, ("AWS_ACCESS_KEY_ID", "AWS_SECRET_ACCESS_KEY")
        )
        return cls(name, endpoint, *credentials)

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Bucket | None":
        """Return the bucket configured for the session, or None if none is set."""
        name = spark.conf.get(NAME_SETTING, None)
        return (
            cls.from_environment(name, spark.conf.get(ENDPOINT_SETTING))
            if name
            else None
        )

    def uri(self, key: str) -> str:
        """Return the ``s3a://`` URI for an object key in this bucket."""
        return f"s3a://{self.name}/{key.lstrip('/')}"

    def settings(self) -> dict[str, str]:
        """Return per-bucket Hadoop settings, so credentials are never sent to other endpoints."""
        provider_type = "Anonymous" if self.access_key is None else "Simple"
        options = {
            "endpoint": self.endpoint,
            "path.style.access": "true",
            "connection.ssl.enabled": str(
                not self.endpoint.startswith("http://")
            ).lower(),
            "aws.credentials.provider": f"org.apache.hadoop.fs.s3a.{provider_type}AWSCredentialsProvider",
            "access.key": self.access_key,
            "secret.key": self.secret_key,
        }
        prefix = f"fs.s3a.bucket.{self.name}"
        return {
            f"{prefix}.{name}": value
            for name, value in options.items()
            if value is not None
        }

    def attach(self, spark: SparkSession) -> None:
        """Configure the session to read and write this bucket's ``s3a://`` paths.

        Call this before first accessing the bucket, since Hadoop caches the initial connection.
        """
        for name, value in self.settings().items():
            spark.conf.set(name, value)
