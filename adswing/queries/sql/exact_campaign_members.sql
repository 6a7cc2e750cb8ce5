-- Both periods' sums per campaign and member, with spend still decimal.
-- uses: project_dimension
SELECT campaign_name, detail_type, dim_name, dim_sub, dim_extra,
       coalesce(sum(spend) FILTER (period_tag = 'previous'), 0) AS prev_spend,
       coalesce(sum(spend) FILTER (period_tag = 'current'), 0) AS curr_spend,
       coalesce(sum(installs) FILTER (period_tag = 'previous'), 0)::BIGINT AS prev_installs,
       coalesce(sum(installs) FILTER (period_tag = 'current'), 0)::BIGINT AS curr_installs,
       coalesce(sum(impressions) FILTER (period_tag = 'previous'), 0)::BIGINT AS prev_impressions,
       coalesce(sum(impressions) FILTER (period_tag = 'current'), 0)::BIGINT AS curr_impressions,
       coalesce(sum(clicks) FILTER (period_tag = 'previous'), 0)::BIGINT AS prev_clicks,
       coalesce(sum(clicks) FILTER (period_tag = 'current'), 0)::BIGINT AS curr_clicks
FROM project_dimension
GROUP BY ALL
