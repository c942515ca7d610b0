"""Each query with reference SQL returns the rows DuckDB computes from the same tables."""

import os

import pytest

from sparkclassify.plans import census, comments, heart, inputs, risk, survey, wording
from sparkclassify.plans.reference_sql import available, load_sql

QUERIES = {
    "lookup_comment_by_id": comments.lookup_comment_by_id,
    "comments_with_label": comments.comments_with_label,
    "label_hierarchy_violations": comments.label_hierarchy_violations,
    "preview_rows": comments.preview_rows,
    "validate_comments": comments.validate_comments,
    "cap_training_rows": comments.cap_training_rows,
    "label_prevalence": comments.label_prevalence,
    "queue_label_coverage": comments.queue_label_coverage,
    "tokenize_comments": comments.tokenize_comments,
    "term_bucket_counts": comments.term_bucket_counts,
    "idf_weights": comments.idf_weights,
    "tfidf_vectors": comments.tfidf_vectors,
    "checkup_rows_with_nulls": heart.checkup_rows_with_nulls,
    "complete_checkups": heart.complete_checkups,
    "complete_case_retention": heart.complete_case_retention,
    "dedupe_checkups": heart.dedupe_checkups,
    "keyed_train_test_split": heart.keyed_train_test_split,
    "describe_checkups": heart.describe_checkups,
    "assemble_checkup_features": heart.assemble_checkup_features,
    "read_census_test_lines": census.read_census_test_lines,
    "census_line_quarantine": census.census_line_quarantine,
    "clean_income_label": census.clean_income_label,
    "placeholder_counts": census.placeholder_counts,
    "unseen_test_categories": census.unseen_test_categories,
    "index_categories": census.index_categories,
    "one_hot_test_rows": census.one_hot_test_rows,
    "census_feature_vectors": census.census_feature_vectors,
    "feature_slot_names": census.feature_slot_names,
    "index_income_label": census.index_income_label,
    "table_shape": inputs.table_shape,
    "column_profile": inputs.column_profile,
    "null_summary": inputs.null_summary,
    "profile_datasets": inputs.profile_datasets,
    "stage_raw_inputs": inputs.stage_raw_inputs,
    "weighted_income_rates": survey.weighted_income_rates,
    "survey_drift_report": survey.survey_drift_report,
    "complete_case_bias": risk.complete_case_bias,
    "telling_terms_by_label": wording.telling_terms_by_label,
    "queue_vocabulary_drift": wording.queue_vocabulary_drift,
}

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_root, same_rows, name, scale):
    data_dir = os.path.join(data_root, scale)
    same_rows(QUERIES[name](spark, data_dir), data_dir, load_sql(name))


def test_every_library_sql_file_has_a_query():
    assert set(available()) == set(QUERIES)
