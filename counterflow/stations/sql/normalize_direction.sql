SELECT objectid, richtung_out, direction_out FROM entries
