-- Sales rows with route and mechanism.
SELECT s.*,
       (
           SELECT min(route_of_administration)
           FROM analogs
           WHERE lower(analog_brand_name) = s.analog
       ) AS route_of_administration,
       (
           SELECT min(class_of_moa)
           FROM mechanism_list m
           WHERE m.tumor = s.tumor AND m.analog_molecule_name = s.analog_molecule_name
             AND m.biomarker = s.biomarker AND m.patient_segment = s.patient_segment
             AND m.lot_tag = s.lot_tag
       ) AS class_of_moa
FROM combined_sales s
