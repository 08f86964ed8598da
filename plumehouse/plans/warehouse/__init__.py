"""The star schema and its marts: six dimensions, one fact table, three load strategies, and audits.

* `yearly_load` is the established load, whose keys and row counts existing dashboards depend on. It loads the
  data as is: a code with two labels, or a site with two positions, fans out into multiple facts.
* `strict_load` stores one fact per reading and guarantees primary and foreign key integrity.
* `rebuild` replaces the whole schema in one run, with integer surrogate keys.
"""
