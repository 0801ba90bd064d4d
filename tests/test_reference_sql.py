"""Each job against the DuckDB statement that states what it returns."""

from __future__ import annotations

import pytest

import os

from sql_checks import assert_same_rows, duck_over
from lexigraph.plans import answers as AJ
from lexigraph.plans import documents as DJ
from lexigraph.plans import graph as GJ
from lexigraph.plans import records as RJ
from lexigraph.plans import topics as TJ

CASES = [
    (AJ.answer_triage, AJ.ANSWER_TRIAGE_SQL),
    (AJ.answer_summaries, AJ.ANSWER_SUMMARIES_SQL),
    (AJ.answer_relation_lines, AJ.ANSWER_RELATION_LINES_SQL),
    (AJ.relation_lines_clean, AJ.RELATION_LINES_CLEAN_SQL),
    (AJ.triples_literal, AJ.TRIPLES_LITERAL_SQL),
    (AJ.triple_rejects, AJ.TRIPLE_REJECTS_SQL),
    (AJ.triples_clean, AJ.TRIPLES_CLEAN_SQL),
    (AJ.current_answers, AJ.CURRENT_ANSWERS_SQL),
    (AJ.answers_to_triples, AJ.ANSWERS_TO_TRIPLES_SQL),
    (AJ.triple_texts, AJ.TRIPLE_TEXTS_SQL),
    (AJ.extraction_yield_per_document, AJ.EXTRACTION_YIELD_SQL),
    (AJ.summary_length_check, AJ.SUMMARY_LENGTH_CHECK_SQL),
    (AJ.answer_health_by_model, AJ.ANSWER_HEALTH_BY_MODEL_SQL),
    (AJ.relation_type_frequency, AJ.RELATION_TYPE_FREQUENCY_SQL),
    (AJ.concept_document_frequency, AJ.CONCEPT_DOCUMENT_FREQUENCY_SQL),
    (AJ.concept_cooccurrence, AJ.CONCEPT_COOCCURRENCE_SQL),
    (AJ.entity_mentions_by_month, AJ.ENTITY_MENTIONS_BY_MONTH_SQL),
    (AJ.summary_entity_coverage, AJ.SUMMARY_ENTITY_COVERAGE_SQL),
    (AJ.answer_drift_by_model, AJ.ANSWER_DRIFT_BY_MODEL_SQL),
    (GJ.relation_conflicts, GJ.RELATION_CONFLICTS_SQL),
    (GJ.graph_vertices, GJ.GRAPH_VERTICES_SQL),
    (GJ.graph_edges, GJ.GRAPH_EDGES_SQL),
    (GJ.top_connected_concepts, GJ.TOP_CONNECTED_CONCEPTS_SQL),
    (GJ.entity_degree, GJ.ENTITY_DEGREE_SQL),
    (GJ.edge_match, GJ.EDGE_MATCH_SQL),
    (GJ.relation_paths, GJ.RELATION_PATHS_SQL),
    (GJ.reciprocal_relations, GJ.RECIPROCAL_RELATIONS_SQL),
    (GJ.entity_neighborhood, GJ.ENTITY_NEIGHBORHOOD_SQL),
    (GJ.entity_case_variants, GJ.ENTITY_CASE_VARIANTS_SQL),
    (GJ.concept_ancestors, GJ.CONCEPT_ANCESTORS_SQL),
    (GJ.merge_entity_variants, GJ.MERGE_ENTITY_VARIANTS_SQL),
    (GJ.graph_edge_history, GJ.GRAPH_EDGE_HISTORY_SQL),
    (GJ.concept_taxonomy, GJ.CONCEPT_TAXONOMY_SQL),
    (GJ.retract_gone_pages, GJ.RETRACT_GONE_PAGES_SQL),
    (GJ.missing_fact_candidates, GJ.MISSING_FACT_CANDIDATES_SQL),
    (GJ.graph_connected_components, GJ.GRAPH_CONNECTED_COMPONENTS_SQL),
    (RJ.manifest_read, RJ.MANIFEST_READ_SQL),
    (RJ.manifest_validate, RJ.MANIFEST_VALIDATE_SQL),
    (RJ.seed_entities, RJ.SEED_ENTITIES_SQL),
    (RJ.manifest_preview, RJ.MANIFEST_PREVIEW_SQL),
    (RJ.crawl_replay, RJ.CRAWL_REPLAY_SQL),
    (RJ.latest_page_per_url, RJ.LATEST_PAGE_PER_URL_SQL),
    (RJ.resume_pending_fetches, RJ.RESUME_PENDING_FETCHES_SQL),
    (RJ.fetch_health_by_host, RJ.FETCH_HEALTH_BY_HOST_SQL),
    (DJ.triple_provenance, DJ.TRIPLE_PROVENANCE_SQL),
    (DJ.source_concept_overlap, DJ.SOURCE_CONCEPT_OVERLAP_SQL),
    (DJ.resume_pending_answers, DJ.RESUME_PENDING_ANSWERS_SQL),
    (DJ.relation_type_by_site, DJ.RELATION_TYPE_BY_SITE_SQL),
    (DJ.entity_first_seen, DJ.ENTITY_FIRST_SEEN_SQL),
    (DJ.concept_glossary, DJ.CONCEPT_GLOSSARY_SQL),
    (TJ.term_counts, TJ.TERM_COUNTS_SQL),
    (TJ.term_vocabulary, TJ.TERM_VOCABULARY_SQL),
    (TJ.tfidf_weights, TJ.TFIDF_WEIGHTS_SQL),
    (TJ.cluster_assign_fixed, TJ.CLUSTER_ASSIGN_FIXED_SQL),
    (TJ.cluster_top_terms, TJ.CLUSTER_TOP_TERMS_SQL),
    (TJ.cluster_report, TJ.CLUSTER_REPORT_SQL),
    (TJ.cluster_csv_sinks, TJ.CLUSTER_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, sf, job, sql):
    assert_same_rows(job(spark, sf), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    """The same checks on tables full of nulls, repeated rows and keys."""
    folder = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, folder), duck_over(folder), sql)
