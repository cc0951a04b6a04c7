SELECT objectid, bezeichnung, site_name FROM entries
