"""Every job of the library by name."""

from __future__ import annotations

from ragtables.plans import addlog, metadata, qa, search
from ragtables.streaming import addlog_stream, qa_stream, topic_stream

JOBS = {
    # add log and collections
    "collection_state": addlog.collection_state,
    "add_conflicts": addlog.add_conflicts,
    "adds_per_day": addlog.adds_per_day,
    "retried_batches": addlog.retried_batches,
    "collection_stats": addlog.collection_stats,
    "index_adds_quarantine": addlog.index_adds_quarantine,
    "distinct_ids_approx": addlog.distinct_ids_approx,
    "document_length_quantiles": addlog.document_length_quantiles,
    "collection_append": addlog.collection_append,
    "collection_drop_rebuild": addlog.collection_drop_rebuild,
    # stored metadata
    "collection_window_diff": addlog.collection_window_diff,
    "subset_balance_report": search.subset_balance_report,
    "decision_prediction_scores": metadata.decision_prediction_scores,
    "metadata_decode": metadata.metadata_decode,
    "restore_qa_records": metadata.restore_qa_records,
    "metadata_key_coverage": metadata.metadata_key_coverage,
    "mesh_term_counts": metadata.mesh_term_counts,
    "decision_distribution": metadata.decision_distribution,
    "label_section_counts": metadata.label_section_counts,
    # QA uploads and the index build
    "qa_files_quarantine": qa.qa_files_quarantine,
    "qa_records_unpivot": qa.qa_records_unpivot,
    "qa_conform": qa.qa_conform,
    "qa_rag_text": qa.qa_rag_text,
    "qa_embed_hashed": qa.qa_embed_hashed,
    "qa_embed_model": qa.qa_embed_model,
    "qa_embed_stored": qa.qa_embed_stored,
    "qa_index_build": qa.qa_index_build,
    "embed_status_split": qa.embed_status_split,
    "ingest_report": qa.ingest_report,
    "embedded_copy_write": qa.embedded_copy_write,
    "keyed_json_export": qa.keyed_json_export,
    "metadata_encode": qa.metadata_encode,
    "qa_upload_vs_index": qa.qa_upload_vs_index,
    # search and subsets
    "knn_join": search.knn_join,
    "knn_join_cosine": search.knn_join_cosine,
    "knn_join_ip": search.knn_join_ip,
    "knn_search": search.knn_search,
    "result_keys": search.result_keys,
    "query_slugs": search.query_slugs,
    "topic_subset_export": search.topic_subset_export,
    "subset_export_manifest": search.subset_export_manifest,
    "subset_union": search.subset_union,
    "topic_overlap": search.topic_overlap,
    "topic_requests_report": search.topic_requests_report,
    "hashed_topic_search": search.hashed_topic_search,
    "interactive_search": search.interactive_search,
    # streams
    "collection_state_stream": addlog_stream.collection_state_stream,
    "adds_running_totals": addlog_stream.adds_running_totals,
    "qa_index_stream": qa_stream.qa_index_stream,
    "topic_stream_search": topic_stream.topic_stream_search,
}
