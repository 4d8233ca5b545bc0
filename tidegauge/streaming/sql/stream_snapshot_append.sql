-- Every usable snapshot, once.
-- uses: usable_snapshots
SELECT * FROM usable_snapshots
