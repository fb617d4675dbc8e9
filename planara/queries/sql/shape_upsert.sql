WITH winners AS (
    SELECT * FROM shape_edits
    WHERE shape_id IS NOT NULL AND edited_at IS NOT NULL AND (
        edit_kind = 'delete'
        OR (edit_kind = 'upsert' AND edit_id IN (SELECT id FROM wkt_rows WHERE source = 'shape_edits' AND is_good))
    )
    QUALIFY row_number() OVER (PARTITION BY shape_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT shape_id, wkt, payload, edit_id FROM winners WHERE edit_kind = 'upsert'
UNION ALL SELECT shape_id, wkt, payload, NULL FROM stored_shapes ANTI JOIN winners USING (shape_id)
