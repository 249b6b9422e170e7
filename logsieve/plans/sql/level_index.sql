-- uses: numbered_levels
SELECT level, level_idx, windows FROM numbered_levels
