"""Jobs of the fleet model. Every job takes (spark, root), where root is the folder of the raw tables,
and returns a DataFrame; jobs that store tables also write them below the session's checkpoint folder
or a given output folder."""
