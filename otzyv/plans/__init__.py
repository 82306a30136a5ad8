"""End-to-end jobs. Each takes a session and a folder of input tables and
returns the result DataFrame; jobs that store results write them under a
fresh folder inside the shared ``spark.checkpoint.dir`` unless given one."""
