"""Reports, dashboard panels, alert rules, rollups and id assignment."""
