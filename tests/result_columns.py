"""Expected output schema of each named query. Downstream consumers rely on these columns."""

RESULT_COLUMNS = {
    "grade_distribution": "subject string, instructor string, course_title string, grade string, students bigint",
    "grade_csv_ingest": (
        "file_id bigint, byte_pos bigint, course_year int, term string, year_term string, subject string, "
        "course_number int, course_title string, n_a_plus bigint, n_a bigint, n_a_minus bigint, n_b_plus bigint, n_b "
        "bigint, n_b_minus bigint, n_c_plus bigint, n_c bigint, n_c_minus bigint, n_d_plus bigint, n_d bigint, "
        "n_d_minus bigint, n_f bigint, n_w bigint, instructor string"
    ),
    "grade_upload_dashboard": (
        "subject string, subject_no int, instructor string, option_no int, is_default boolean, is_opening boolean, "
        "course_title string, grade string, grade_no int, students bigint"
    ),
    "grade_csv_column_types": (
        "file_id bigint, column_no int, column_name string, inferred_type string, n_present bigint, n_missing bigint"
    ),
    "grade_totals_merge": (
        "subject string, instructor string, course_title string, sections bigint, n_a_plus bigint, n_a bigint, "
        "n_a_minus bigint, n_b_plus bigint, n_b bigint, n_b_minus bigint, n_c_plus bigint, n_c bigint, n_c_minus "
        "bigint, n_d_plus bigint, n_d bigint, n_f bigint, n_w bigint, merge_action string"
    ),
    "grade_default_chart": (
        "subject string, instructor string, course_title string, grade string, grade_no int, students bigint"
    ),
    "course_grade_totals": (
        "subject string, instructor string, course_title string, sections bigint, n_a_plus bigint, n_a bigint, "
        "n_a_minus bigint, n_b_plus bigint, n_b bigint, n_b_minus bigint, n_c_plus bigint, n_c bigint, n_c_minus "
        "bigint, n_d_plus bigint, n_d bigint, n_d_minus bigint, n_f bigint, n_w bigint"
    ),
    "course_grade_shares": (
        "subject string, instructor string, course_title string, grade string, students bigint, share double"
    ),
    "compare_course_instructors": (
        "subject string, course_title string, instructor string, n_peers bigint, students bigint, peer_students "
        "bigint, shares array<double>, peer_shares array<double>, distance double"
    ),
    "instructor_sections": (
        "record_no bigint, course_year int, term string, year_term string, subject string, course_number int, "
        "course_title string, n_a_plus bigint, n_a bigint, n_a_minus bigint, n_b_plus bigint, n_b bigint, n_b_minus "
        "bigint, n_c_plus bigint, n_c bigint, n_c_minus bigint, n_d_plus bigint, n_d bigint, n_d_minus bigint, n_f "
        "bigint, n_w bigint, instructor string"
    ),
    "instructor_course_totals": (
        "course_title string, sections bigint, n_a_plus bigint, n_a bigint, n_a_minus bigint, n_b_plus bigint, n_b "
        "bigint, n_b_minus bigint, n_c_plus bigint, n_c bigint, n_c_minus bigint, n_d_plus bigint, n_d bigint, n_f "
        "bigint, n_w bigint"
    ),
    "subject_options": "subject string, first_record bigint, subject_no bigint",
    "instructor_options": "subject string, instructor string, first_record bigint, option_no int, is_default boolean",
    "subject_instructor_lists": "subject string, subject_no int, instructors array<string>",
    "subject_grade_histogram": (
        "subject string, grade string, course_title string, students bigint, stack_start bigint, bar_total bigint"
    ),
    "grade_count_histogram": "subject string, instructor string, course_title string, bin_start bigint, n_grades int",
    "grade_correlations": "subject string, grade_a string, grade_b string, sections bigint, correlation double",
    "cell_table_scan": "row_key string, family string, qualifier string, ts bigint, cell_value string",
    "cell_upsert": "row_key string, family string, qualifier string, ts bigint, cell_value string",
    "cell_multi_table_write": (
        "target_table string, row_key string, family string, qualifier string, ts bigint, cell_value string"
    ),
    "compact_cell_table": (
        "family string, rows_before bigint, rows_kept bigint, n_repeats bigint, n_superseded bigint, bytes_kept "
        "bigint, bytes_dropped bigint"
    ),
    "export_post_messages": "row_key string, message string",
    "pending_messages": "row_key string, message string",
    "unprocessed_post_cells": "row_key string, family string, qualifier string, ts bigint, cell_value string",
    "typed_post_table": (
        "row_key string, author string, title string, thread_id bigint, views bigint, message_bytes int, n_bad int"
    ),
    "qualifier_inventory": (
        "family string, qualifier string, n_rows bigint, n_versions bigint, first_ts bigint, last_ts bigint"
    ),
    "first_post_cells": "row_key string, family string, qualifier string, ts bigint, cell_value string",
    "processing_backlog": "has_message boolean, flagged boolean, processed boolean, n_posts bigint",
    "parse_row_dumps": (
        "dump_key string, cell_no int, row_key string, family string, qualifier string, ts bigint, cell_value string"
    ),
    "first_row_qualifiers": "row_key string, cell_no int, qualifier string",
    "stamp_category_cells": "row_key string, family string, qualifier string, cell_value string",
    "tfidf_vocabulary": "term string, term_no bigint, df bigint, idf double",
    "tfidf_vectors": "line_pos bigint, term string, term_count int, weight double",
    "hashed_term_vectors": "line_pos bigint, n_terms int, slots array<int>, weights array<double>",
    "cosine_self_join": "left_pos bigint, right_pos bigint, sim double",
    "similar_lines_approx": "left_pos bigint, right_pos bigint, sim double",
    "paired_corpus_scan": "file_id bigint, byte_pos bigint, side string, doc_no int, line_text string",
    "cosine_similarity_join": "file_id bigint, left_no int, right_no int, sim double",
    "top_ranked_pairs": "file_id bigint, pair_rank int, left_no int, right_no int, sim double",
    "match_documents": "file_id bigint, left_no int, right_no int, sim double",
    "match_documents_hashed": "file_id bigint, left_no int, right_no int, sim double",
    "match_documents_pooled": "left_file bigint, left_no int, right_file bigint, right_no int, sim double",
    "relation_one_hot_levels": (
        "column_name string, level string, feature_no int, feature_name string, n_records bigint"
    ),
    "relation_feature_vectors": (
        "record_no bigint, label int, n_features int, feature_nos array<int>, feature_values array<double>"
    ),
    "classify_relations": (
        "n bigint, n_valid bigint, n_features int, objective double, n_correct bigint, accuracy_pct double"
    ),
    "relation_svm_train": "feature_name string, weight double",
    "relation_svm_cross_validation": "fold int, n_train bigint, n_test bigint, n_correct bigint, accuracy_pct double",
    "relation_svm_predict": "record_no bigint, score double, prediction int",
    "relation_model_accuracy": (
        "n bigint, true_pos bigint, false_pos bigint, false_neg bigint, true_neg bigint, accuracy_pct double, "
        "recall_pct double"
    ),
    "drug_effect_signals": (
        "drug_id string, side_effect_id string, n_candidates bigint, n_predicted bigint, n_messages bigint, "
        "mean_score double"
    ),
    "post_relation_scores": (
        "row_key string, drug_start int, effect_start int, drug_text string, effect_text string, mention_order "
        "string, distance int, drugs_in_between int, se_in_between int, sentences_in_between int, score double, "
        "prediction int"
    ),
    "social_tokens": "row_key string, token_no int, token string, is_word boolean",
    "tag_documents": "line_pos bigint, line_no bigint, tag string, words array<string>",
    "train_document_embeddings": "line_pos bigint, tag string, n_words int, embedding array<double>",
    "train_word_vectors": "word string, occurrences bigint, embedding array<double>",
    "infer_post_embeddings": "row_key string, n_known int, embedding array<double>",
    "post_mean_vectors": "row_key string, n_words int, n_known int, embedding array<double>",
    "kmeans_train": "cluster int, n_docs bigint, centroid array<double>",
    "kmeans_refine_centroids": "cluster int, n_docs bigint, centroid array<double>",
    "kmeans_error_by_k": (
        "k int, n_docs bigint, sum_distance double, sum_squared_distance double, centroids array<array<double>>"
    ),
    "kmeans_assign": "doc_id bigint, cluster int, distance double",
    "kmeans_error": "n_docs bigint, n_skipped bigint, sum_distance double, sum_squared_distance double",
    "cluster_posts": "row_key string, cluster int, distance double, flag string",
    "cluster_inferred_posts": (
        "row_key string, n_known int, embedding array<double>, cluster int, distance double, flag string"
    ),
    "cluster_row_dumps": (
        "dump_key string, row_key string, n_known int, embedding array<double>, cluster int, distance double, flag "
        "string"
    ),
    "incremental_cluster_posts": "row_key string, family string, qualifier string, cell_value string",
    "cluster_top_words": "cluster int, word_rank int, word string, n_posts bigint, share_gap double",
    "token_spans": "row_key string, start_pos int, end_pos int, span_text string, kind string",
    "space_spans": "row_key string, start_pos int, end_pos int, span_text string",
    "sentence_splits": "row_key string, start_pos int, end_pos int, span_text string, kind string",
    "sentence_spans": "row_key string, start_pos int, end_pos int, span_text string, sentence_no int",
    "pos_tags": "row_key string, start_pos int, end_pos int, span_text string, pos_tag string",
    "verb_groups": "row_key string, start_pos int, end_pos int, span_text string, n_tokens int",
    "noun_chunks": "row_key string, start_pos int, end_pos int, span_text string, n_tokens int",
    "entity_spans": "row_key string, start_pos int, end_pos int, span_text string, entity_type string",
    "entity_mention_counts": "entity_type string, entity string, n_mentions bigint, n_posts bigint",
    "drug_effect_candidates": (
        "row_key string, drug_start int, effect_start int, drug_text string, effect_text string, mention_order "
        "string, distance int, drugs_in_between int, se_in_between int, sentences_in_between int"
    ),
    "merge_annotations": (
        "row_key string, tokens array<struct<start_pos:int,end_pos:int,span_text:string,label:string>>, spaces "
        "array<struct<start_pos:int,end_pos:int,span_text:string,label:string>>, sentences "
        "array<struct<start_pos:int,end_pos:int,span_text:string,label:string>>, splits "
        "array<struct<start_pos:int,end_pos:int,span_text:string,label:string>>, verb_groups "
        "array<struct<start_pos:int,end_pos:int,span_text:string,label:string>>, noun_chunks "
        "array<struct<start_pos:int,end_pos:int,span_text:string,label:string>>, drugs "
        "array<struct<start_pos:int,end_pos:int,span_text:string,label:string>>, side_effects "
        "array<struct<start_pos:int,end_pos:int,span_text:string,label:string>>, regimens "
        "array<struct<start_pos:int,end_pos:int,span_text:string,label:string>>, alt_therapies "
        "array<struct<start_pos:int,end_pos:int,span_text:string,label:string>>, alt_drugs "
        "array<struct<start_pos:int,end_pos:int,span_text:string,label:string>>"
    ),
    "annotate_posts": (
        "row_key string, family string, qualifier string, cell_value string, n_spans int, flag_value string, batch_id"
        " string"
    ),
    "annotate_new_posts": (
        "row_key string, n_tokens int, n_sentences int, n_verb_groups int, n_noun_chunks int, n_entities int, "
        "batch_id string"
    ),
    "annotate_with_own_model": "row_key string, family string, qualifier string, cell_value string, n_spans int",
    "stream_cell_upsert": (
        "target_table string, row_key string, family string, qualifier string, ts bigint, cell_value string"
    ),
    "stream_pending_dumps": "dump_key string, row_key string, message string",
    "stream_cluster_posts": "row_key string, cluster int, flag string",
    "stream_annotate_posts": (
        "row_key string, message_ts bigint, n_tokens int, n_sentences int, n_verb_groups int, n_noun_chunks int, "
        "n_entities int"
    ),
    "stream_grade_totals": "subject string, instructor string, course_title string, grade string, students bigint",
    "stream_valid_relations": "record_no bigint, system_id string, drug_id string, side_effect_id string, score double",
    "stream_kmeans_update": "cluster int, n_docs bigint, centroid array<double>",
}
