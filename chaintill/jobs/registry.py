"""Publish the registry of deployed contracts and the list of skipped, invalid manifests."""

import logging

from pyspark.sql import DataFrame

from chaintill.operators.abi import abi_entries
from chaintill.sources.manifests import unusable_manifests, get_valid_manifests
from chaintill.sources.published import publish

log = logging.getLogger(__name__)

_MAX_LOGGED_MANIFESTS = 20


def build_registry(manifests: DataFrame, output_folder: str) -> DataFrame:
    """Publish `contract_registry` and `unusable_manifests`, and return the registry.

    Neither table includes wallet data from the manifests. The first invalid files are also logged.
    """
    published = publish(
        output_folder,
        contract_registry=abi_entries(get_valid_manifests(manifests)).drop("inputs"),
        unusable_manifests=unusable_manifests(manifests),
    )
    for path, reason in published["unusable_manifests"].take(_MAX_LOGGED_MANIFESTS):
        log.warning("Skipping the manifest %s: %s", path, reason)
    return published["contract_registry"]
