"""The corpus operators over whole tables: one job of ``(spark, data_dir)`` for each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ragtables.llm import (collocations, languages, line_dedup, line_quality, personal_data, phrase_index, shards, simhash,
                           source_mix, token_counts, url_filter)
from ragtables.sources.tables import read_table

#: Rules for page URLs: hosts with their subdomains, and how the path starts.
URL_RULES = [
    url_filter.Rule("org", "/", True),
    url_filter.Rule("example.org", "/es/", False),
    url_filter.Rule("example.org", "/en/1", False),
    url_filter.Rule("com", "/fr/", True),
    url_filter.Rule("com", "/de/", False),
]


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1,024 tokens.

    ``tokenizer`` is the path of a ``tokenizer.json`` that the driver can read; by default
    ``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return token_counts.with_token_counts(read_table(spark, data_dir, "documents"), file.read())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules and content share of every document, and whether it is good enough to keep."""
    return line_quality.with_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes of every document."""
    return source_mix.mixed_documents(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every document shares with the benchmark, in windows of ten words."""
    return phrase_index.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: fingerprints of three-word shingles, two bits apart at most."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document that an earlier document has, give or take a character or, in long lines, a word."""
    return line_dedup.repeated_lines(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards with equal numbers of documents, equal texts together where they fit."""
    return shards.sharded_documents(read_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mail and network addresses, card and phone numbers in every document."""
    return personal_data.personal_data(read_table(spark, data_dir, "documents"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl every page's URL, by ``URL_RULES`` and by what they let through elsewhere."""
    return url_filter.judged_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, told from its text."""
    return languages.with_languages(read_table(spark, data_dir, "documents"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language, of two to five words that stand together a hundred times or more."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
