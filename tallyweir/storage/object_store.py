"""Access to S3-compatible object stores, configured from the environment."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession


def s3a_settings(environ: Mapping[str, str]) -> dict[str, str]:
    """Translate environment variables into Hadoop S3A settings.

    ``S3_ENDPOINT_URL`` and ``BUCKET_PORT`` define a custom endpoint with path-style access. TLS is
    enabled unless the endpoint starts with ``http://``. Without ``AWS_ACCESS_KEY_ID`` and
    ``AWS_SECRET_ACCESS_KEY``, the cluster's default credentials are used.
    """
    settings = {}
    if endpoint := environ.get("S3_ENDPOINT_URL", "").rstrip("/"):
        port = environ.get("BUCKET_PORT")
        settings["fs.s3a.endpoint"] = f"{endpoint}:{port}" if port else endpoint
        settings["fs.s3a.path.style.access"] = "true"
        settings["fs.s3a.connection.ssl.enabled"] = str(
            not endpoint.startswith("http://")
        ).lower()

    access_key = environ.get("AWS_ACCESS_KEY_ID")
    secret_key = environ.get("AWS_SECRET_ACCESS_KEY")
    if bool(access_key) != bool(secret_key):
        raise ValueError(
            "Set both AWS_ACCESS_KEY_ID and AWS_SECRET_ACCESS_KEY, or neither"
        )
    if access_key:
        settings["fs.s3a.access.key"] = access_key
        settings["fs.s3a.secret.key"] = secret_key
        if token := environ.get("AWS_SESSION_TOKEN"):
            settings["fs.s3a.session.token"] = token
    return settings


def configure_object_store(spark: SparkSession, uri: str) -> None:
    """Apply S3A settings to the session for an ``s3a://`` URI. No-op for other paths."""
    if uri.startswith("s3a://"):
        for key, value in s3a_settings(os.environ).items():
            spark.conf.set(key, value)
