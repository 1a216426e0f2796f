-- uses: distinct_events, resolve_metrics
SELECT * FROM distinct_events JOIN resolve_metrics USING (metric_id)
