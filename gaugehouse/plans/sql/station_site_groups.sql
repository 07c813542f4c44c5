-- uses: sites
SELECT location_id, site_id, n_members, n_links FROM sites
