"""Create models from the Spark configuration.

The prefixes ``spark.citeloom.embedding`` and ``spark.citeloom.chat`` each take a ``url``, a ``model``
name and an optional ``tokenVariable``. The embedding model also requires a ``dimension``, and
accepts a local ``folder`` for ``OnnxEmbedder`` instead of a ``url``.
"""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from citeloom.models.calls import Endpoint
from citeloom.models.chat import ChatModel, ExtractiveChatModel, ServedChatModel
from citeloom.models.embedders import Embedder, HashingEmbedder, ServedEmbedder
from citeloom.models.onnx_embedder import OnnxEmbedder
from citeloom.models.tokenizers import Tokenizer

_EMBEDDING_CONF_PREFIX = "spark.citeloom.embedding"
_CHAT_CONF_PREFIX = "spark.citeloom.chat"

logger = logging.getLogger(__name__)


def _get_endpoint(
    spark: SparkSession, prefix: str, fallback_message: str
) -> Endpoint | None:
    url = spark.conf.get(f"{prefix}.url", None)
    if url is None:
        logger.warning("%s.url is not set, so %s", prefix, fallback_message)
        return None
    return Endpoint(url, spark.conf.get(f"{prefix}.tokenVariable", None))


def get_embedder(spark: SparkSession) -> Embedder:
    """Return the configured local or served embedder, falling back to ``HashingEmbedder``."""
    folder = spark.conf.get(f"{_EMBEDDING_CONF_PREFIX}.folder", None)
    source = folder or _get_endpoint(
        spark, _EMBEDDING_CONF_PREFIX, "texts are embedded by hashing their terms"
    )
    if source is None:
        return HashingEmbedder()
    embedder_cls = OnnxEmbedder if folder else ServedEmbedder
    dimension = int(spark.conf.get(f"{_EMBEDDING_CONF_PREFIX}.dimension"))
    return embedder_cls(
        source, spark.conf.get(f"{_EMBEDDING_CONF_PREFIX}.model"), dimension
    )


def get_chat_model(spark: SparkSession, tokenizer: Tokenizer) -> ChatModel:
    """Return the configured chat model, falling back to ``ExtractiveChatModel`` with ``tokenizer``."""
    endpoint = _get_endpoint(
        spark, _CHAT_CONF_PREFIX, "answers only quote the retrieved chunks"
    )
    if endpoint is None:
        return ExtractiveChatModel(tokenizer)
    return ServedChatModel(endpoint, spark.conf.get(f"{_CHAT_CONF_PREFIX}.model"))
