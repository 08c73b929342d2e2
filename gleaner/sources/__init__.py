"""Input tables, topics, listing files, the jobs table store and the working folder."""
