"""End-to-end jobs.  Each public job takes a session and the folder holding
the delivered tables, reads them with their schemas, and returns a DataFrame;
jobs with side outputs also write tables to a fresh folder (an explicit
``out_dir``, or one under the session's checkpoint folder)."""
