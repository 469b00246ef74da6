-- Two builds, the second from the corrected plays. A model that is skipped keeps its rows.
-- uses: build_outcomes
-- uses: build_outcomes as second_build with stg_pbp=corrected_plays
SELECT 1 AS run, model, status, row_count, run_ok FROM build_outcomes
UNION ALL
SELECT 2, model, b.status, coalesce(b.row_count, a.row_count), b.run_ok
FROM build_outcomes a JOIN second_build b USING (model)
