-- The edits that were meant to turn a campaign or one of its ad groups up or down.
-- uses: edit_intents
SELECT DISTINCT edit_id, campaign_name, edit_date, object_type, field, intent
FROM edit_history JOIN edit_intents USING (edit_id)
WHERE object_type IN ('campaign', 'ad_group') AND campaign_name IS NOT NULL AND intent IS NOT NULL
